import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from touchline.llm.collocations import BASES, Polynomial, mine_collocations, words_of

from .rows import ODD, prose, table

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plainly_mined(rows, min_count, longest, top, absorb=100):
    """The same phrases, counted one by one in memory."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = [w for w in re.split(r"[ \t]+", piece) if w]
            totals[lang] += len(words)
            for n in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = Counter()
        for p, a in frequent.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    inside[p[i : i + n]] = max(inside[p[i : i + n]], a)
        found = []
        for p, a in frequent.items():
            cuts = [(1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            if 100 * inside[p] < absorb * a:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -s))
    return sorted(out)


def corpus(spark):
    passage = prose(5, 40)
    texts = ODD + [prose(i % 60, 60).replace("ka", "Ka") for i in range(150)]
    texts += [f"{prose(i, 8)} {passage}\t {prose(i + 1, 5)}" for i in range(30)] + ["x  y\tz. x y, z"] * 9
    docs = table(spark, texts)
    return docs.unionByName(docs.limit(40)).repartition(5)


@pytest.mark.parametrize("bits, absorb", [(64, 100), (9, 60)])
def test_phrases_match_a_plain_count(spark, bits, absorb):
    """With nine bits most fingerprints are shared, so counts must come from the text."""
    docs = corpus(spark)
    found = mine_collocations(docs, min_count=4, top=150, bits=bits, absorb=absorb).collect()
    expected = plainly_mined([(r.lang or "und", r.text) for r in docs.collect()], 4, 5, 150, absorb)
    assert len(expected) > 200
    assert sorted(map(tuple, found)) == expected


def test_hashes_do_not_depend_on_surroundings():
    polynomial = Polynomial(BASES[0])
    filler = "lorem ipsum " * 60_000
    texts = pa.array(["one two", f"{filler}one TWO", "ne two", "", f"x{filler}", "one", "two"])
    words = words_of(texts, np.zeros(len(texts), np.uint64), [polynomial])
    of_row = [words.hashes[0][words.row == i] for i in range(len(texts))]
    assert (of_row[0] == of_row[1][-2:]).all() and of_row[0][1] == of_row[2][1] and of_row[0][0] == of_row[5][0]
    assert len(np.unique(of_row[1])) == 4 and len(of_row[3]) == 0
    long_word = words_of(pa.array(["ab" * 400_000, "c " + "ab" * 400_000]), np.zeros(2, np.uint64), [polynomial])
    assert long_word.hashes[0][0] == long_word.hashes[0][2]


def test_empty_tables(spark):
    assert mine_collocations(table(spark, [])).count() == 0
    assert mine_collocations(table(spark, [None, "", " "])).count() == 0
