import random
import re

import pytest
from xxhash import xxh64_intdigest

from touchline.llm.components import connected_components
from touchline.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_fingerprints

from .rows import ODD, prose, table


def plain_fingerprint(text, k=3):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, linked):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in linked:
        low, high = sorted((find(a), find(b)))
        parent[high] = low
    return {n: find(n) for n in nodes}


def test_near_duplicates_match_brute_force(spark):
    base = [prose(i, 400) for i in range(12)]
    near = [t.replace(t.split()[7 * j], "changed", 1) for t in base for j in range(6)]
    texts = ODD + base + near
    prints = [plain_fingerprint(t) for t in texts]
    close = [(i, j) for i in range(len(texts)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 2]
    want = roots(range(len(texts)), close)
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in near_duplicates(table(spark, texts)).collect()}
    assert found == {i: (prints[i], want[i]) for i in range(len(texts))}
    left = drop_near_duplicates(table(spark, texts))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(want.values()))


def test_links_connect_all_within_the_distance(spark):
    pick = random.Random(5)
    values = {pick.getrandbits(64) for _ in range(60)}
    for v in list(values):
        values |= {v ^ (1 << pick.randrange(64)) ^ (1 << pick.randrange(64)) for _ in range(5)}
    signed = sorted(v - 2**64 if v >> 63 else v for v in values)
    links = near_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long"))
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    assert roots(signed, [tuple(r) for r in links.collect()]) == roots(signed, close)
    with pytest.raises(ValueError):
        near_fingerprints(links, max_distance=3)


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200, 200), (301, 300), (300, 301)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    nodes = {n for e in edges if e[0] != e[1] for n in e}
    assert found == roots(nodes, [e for e in edges if e[0] != e[1]])


def test_empty_table(spark):
    assert near_duplicates(table(spark, [])).count() == 0
    assert fingerprint("") == 0
