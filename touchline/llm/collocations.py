"""Phrases whose words keep company more often than chance explains.

Tasks hash every phrase with prefix polynomials: a running sum over the letters gives each
word's fingerprint from two of its values, and a running sum over the words' fingerprints
gives each phrase's.  The shuffle adds up fingerprints, each with a pointer to one
occurrence, and only phrases that turn out frequent are ever written out as text.

Phrases are counted by length.  One can only be frequent if its beginning and its end are, so
a bit table of the frequent fingerprints of one length spares the next length most of its
work.  The table has a fixed size; a false hit costs time, never a wrong count.

A second, independent fingerprint shows where two phrases share the first one.  Such phrases
are counted again by their text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm.tables import stored

# What a byte is: part of a word, white space between words, or the end of a piece.
LETTER, SPACE, END = 0, 1, 2
KINDS = np.zeros(256, np.uint8)
KINDS[list(b" \t")] = SPACE
KINDS[list(b".,;:!?\n\x0b\x0c\r")] = END

# Two odd bases, one for each fingerprint.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
RUN = 1 << 18
TABLE_BITS = 27
# Texts are dealt to 2**PORTION_BITS portions, small numbers that add little to the shuffle.
PORTION_BITS = 12
# Of the second fingerprint so many bits are compared.
SECOND_BITS = 36
# Different phrases that a task holds before it hands them on.
HELD = 1_000_000
# A hot language is ranked in so many parts first.
PARTS = 64


def _powers(base: int) -> np.ndarray:
    factors = np.full(RUN + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


class Polynomial:
    """Hashes of any spans of a sequence, from the prefix sums of one polynomial.

    The sums are taken run by run and only their values at the ends of spans are kept, so a
    span may be of any length.
    """

    def __init__(self, base: int):
        self.up, self.down = _powers(base), _powers(pow(base, -1, 1 << 64))

    def spans(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A hash of ``values[start:end]`` for each span; both ends must be ascending."""
        opened, closed = np.zeros((2, len(starts)), np.uint64)
        back = np.zeros(len(starts), np.uint64)
        total, up, down = np.zeros(1, np.uint64), self.up[:1], self.down[:1]
        for low in range(0, len(values), RUN):
            part = values[low : low + RUN].astype(np.uint64) + np.uint64(1)
            high = low + len(part)
            sums = np.concatenate([total, total + up * np.cumsum(part * self.up[: len(part)], dtype=np.uint64)])
            i, j = np.searchsorted(starts, [low, high])
            opened[i:j] = sums[starts[i:j] - low]
            back[i:j] = down * self.down[starts[i:j] - low]
            i, j = np.searchsorted(ends, [low, high], side="right")
            closed[i:j] = sums[ends[i:j] - low]
            total, up, down = sums[-1:], up * self.up[RUN], down * self.down[RUN]
        return scrambled((closed - opened) * back)


def scrambled(values: np.ndarray) -> np.ndarray:
    """``values`` with every bit depending on all bits, so any of them can pick a table slot."""
    for _ in range(2):
        values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of a batch of texts: where they stand, which piece each is in, and hashes."""

    letters: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    piece: np.ndarray
    row: np.ndarray
    language: np.ndarray
    hashes: list[np.ndarray]


def words_of(texts: pa.Array, language: np.ndarray, polynomials: list[Polynomial]) -> Words:
    """All words of ``texts``, read from the UTF-8 bytes that Arrow holds."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    letters = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    letters = letters + ((letters >= 65) & (letters <= 90)) * np.uint8(32)
    kinds = KINDS[letters]
    inside = np.zeros(len(letters) + 2, bool)
    inside[1:-1] = kinds == LETTER
    border = np.zeros(len(letters) + 1, bool)
    border[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (border[:-1] | ~inside[:-2]))
    ends = np.flatnonzero(inside[1:-1] & (border[1:] | ~inside[2:])) + 1
    row = np.searchsorted(offsets, starts, side="right") - 1
    piece = np.cumsum(kinds == END)[starts] + row
    return Words(
        letters, starts, ends, piece, row, language[row], [p.spans(letters, starts, ends) for p in polynomials]
    )


class PhraseReader:
    """Finds phrases that may be frequent by what is known of shorter ones."""

    def __init__(self, table: np.ndarray, bits: int):
        self.table, self.bits = table, bits
        self.polynomials = [Polynomial(b) for b in BASES]

    def words(self, batch: pa.RecordBatch, fingerprints: int = 1) -> Words:
        return words_of(batch["text"], batch["lang_key"].to_numpy().view(np.uint64), self.polynomials[:fingerprints])

    def hashes(self, words: Words, first: np.ndarray, length: int, which: int = 0) -> np.ndarray:
        found = self.polynomials[which].spans(words.hashes[which], first, first + length)
        found = scrambled(found + words.language[first] + np.uint64(length))
        return found >> np.uint64(64 - self.bits) if which == 0 else found

    def phrases(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For lengths from 1 on, the first words of all phrases whose beginning and end are in
        the table, and the phrases' fingerprints."""
        first, length = np.arange(len(words.starts)), 1
        while True:
            hashes = self.hashes(words, first, length)
            yield first, hashes
            known = np.zeros(len(words.starts) + 1, bool)
            known[first[in_table(self.table, self.slots(hashes))]] = True
            first = np.flatnonzero(known[:-1] & known[1:])
            first = first[words.piece[first] == words.piece[first + length]]
            length += 1

    def slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes >> np.uint64(max(0, self.bits - TABLE_BITS))


def in_table(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def bit_table(slots: DataFrame) -> np.ndarray:
    """One bit for every ``slot``, 16 MB whatever their number."""
    word = F.expr("bit_or(shiftleft(1L, CAST(slot & 63 AS INT)))")
    found = slots.groupBy(F.shiftright("slot", 6).alias("at")).agg(word.alias("word")).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), np.uint64)
    table[found["at"].to_numpy()] = found["word"].to_numpy().view(np.uint64)
    return table


def _merged(parts: list[list[np.ndarray]]) -> list[np.ndarray]:
    """Columns of hashes, counts and others, with rows of equal hashes made one."""
    hashes, n, *rest = (np.concatenate(c) for c in zip(*parts))
    order = np.argsort(hashes, kind="stable")
    ranked = [c[order] for c in (hashes, *rest)]
    new = np.ones(len(order), bool)
    # The next column tells phrases with the same hash apart.
    new[1:] = np.any([c[1:] != c[:-1] for c in ranked[:2]], axis=0)
    at = np.flatnonzero(new)
    counts = np.add.reduceat(n[order], at) if len(at) else n
    return [ranked[0][at], counts, *[c[at] for c in ranked[1:]]]


def _merging(batches: Iterator[list[np.ndarray]]) -> Iterator[list[np.ndarray]]:
    """The batches' columns with equal hashes added up, as far as ``HELD`` rows allow."""
    held, size = [], 0
    for columns in batches:
        held.append(_merged([columns]))
        size += len(held[-1][0])
        if size > HELD:
            held = [_merged(held)]
            size = len(held[0][0])
        if size > HELD // 2 and len(held) == 1:
            yield held.pop()
            size = 0
    if held:
        yield _merged(held)


def count_phrases(texts: DataFrame, length: int, table: np.ndarray, bits: int = 64) -> DataFrame:
    """The phrases of ``length`` words that may be frequent, by fingerprint.

    ``n`` is their count, ``low`` and ``high`` are the lowest and highest second fingerprint,
    and ``portion`` is one in which they occur.  Tasks have already added up what they can, so
    each row goes straight to the task of its fingerprint.
    """
    shared = texts.sparkSession.sparkContext.broadcast(table)
    names = ["phrase_hash", "n", "second"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PhraseReader(shared.value, bits)

        def found() -> Iterator[list[np.ndarray]]:
            for batch in batches:
                words = reader.words(batch, fingerprints=2)
                first, hashes = next(islice(reader.phrases(words), length - 1, None))
                second = reader.hashes(words, first, length, 1) >> np.uint64(64 - SECOND_BITS)
                portion = batch["portion"].to_numpy()[words.row[first]]
                yield [hashes.view(np.int64), np.ones(len(first), np.int64), second.view(np.int64), portion]

        for hashes, n, second, portion in _merging(found()):
            columns = [hashes, n, second << PORTION_BITS | portion]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names)

    found = texts.mapInArrow(count, ", ".join(f"{c} long" for c in names)).repartition("phrase_hash")
    totals = found.groupBy("phrase_hash").agg(F.sum("n").alias("n"), F.min("second").alias("low"), F.max("second").alias("high"))
    return totals.select(
        "phrase_hash", "n", F.shiftright("low", PORTION_BITS).alias("low"), F.shiftright("high", PORTION_BITS).alias("high"),
        F.col("low").bitwiseAND((1 << PORTION_BITS) - 1).alias("portion"),
    )


def _place(slot: Column | np.ndarray, portion: Column | np.ndarray) -> Column | np.ndarray:
    """The slot of a phrase in one portion of the texts."""
    if isinstance(slot, np.ndarray):
        return slot ^ (portion.view(np.uint64) << np.uint64(TABLE_BITS - PORTION_BITS))
    return slot.bitwiseXOR(F.shiftleft(portion, TABLE_BITS - PORTION_BITS))


def _spelled(words: Words, first: np.ndarray, length: int) -> Iterator[str]:
    """The phrases that begin at the words ``first``, with single spaces."""
    for i in first.tolist():
        yield b" ".join(words.letters[words.starts[j] : words.ends[j]].tobytes() for j in range(i, i + length)).decode()


def locate_phrases(
    texts: DataFrame, longest: int, table: np.ndarray, places: np.ndarray, bits: int = 64
) -> DataFrame:
    """``(phrase_hash, words, lang_key, phrase)``: frequent phrases as text.

    ``places`` has the portion of the texts to look for each in.  Phrases that only seem to be
    in it come along.
    """
    shared = texts.sparkSession.sparkContext.broadcast((table, places))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PhraseReader(shared.value[0], bits)
        for batch in batches:
            words, portions = reader.words(batch), batch["portion"].to_numpy()
            for length, (first, hashes) in enumerate(islice(reader.phrases(words), longest), 1):
                here = in_table(shared.value[1], _place(reader.slots(hashes), portions[words.row[first]]))
                hashes, once = np.unique(hashes[here], return_index=True)
                first = first[here][once]
                yield pa.RecordBatch.from_pydict({
                    "phrase_hash": pa.array(hashes.view(np.int64)),
                    "words": pa.array(np.full(len(first), length, np.int32)),
                    "lang_key": pa.array(words.language[first].view(np.int64)),
                    "phrase": pa.array(_spelled(words, first, length), pa.string()),
                })

    found = texts.mapInArrow(locate, "phrase_hash long, words int, lang_key long, phrase string")
    return found.dropDuplicates(["phrase_hash", "words"])


def spell_phrases(texts: DataFrame, longest: int, table: np.ndarray, bits: int, hashes: np.ndarray) -> DataFrame:
    """``(lang_key, phrase, n)`` by text, for all phrases with one of these fingerprints."""
    shared = texts.sparkSession.sparkContext.broadcast((table, hashes))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = PhraseReader(shared.value[0], bits)
        for batch in batches:
            words, times = reader.words(batch), Counter()
            for length, (first, found) in enumerate(islice(reader.phrases(words), longest), 1):
                first = first[np.isin(found, shared.value[1])]
                times.update(zip(words.language[first].view(np.int64).tolist(), _spelled(words, first, length)))
            columns = [[k[0] for k in times], [k[1] for k in times], list(times.values())]
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, ["lang_key", "phrase", "n"])

    found = texts.mapInArrow(spell, "lang_key long, phrase string, n long")
    return found.groupBy("lang_key", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(texts: DataFrame, min_count: int, longest: int, bits: int = 64) -> DataFrame:
    """``(lang_key, phrase, n)`` for phrases of up to ``longest`` words.

    ``texts`` has ``text``, ``lang_key`` and ``portion``.
    """
    often, slot = F.col("n") >= min_count, F.shiftrightunsigned("phrase_hash", max(0, bits - TABLE_BITS))
    table, counted = np.zeros(1 << (TABLE_BITS - 6), np.uint64), []
    for length in range(1, longest + 1):
        found = count_phrases(texts, length, table, bits).filter(often).withColumn("words", F.lit(length))
        counted.append(stored(found, f"phrases_{length}"))
        more = bit_table(counted[-1].select(slot.alias("slot")))
        if not more.any():
            break
        table |= more
    frequent = reduce(DataFrame.unionByName, counted)
    places = bit_table(frequent.select(_place(slot, F.col("portion")).alias("slot")))
    located = stored(locate_phrases(texts, longest, table, places, bits), "located")
    by_hash = frequent.groupBy("phrase_hash").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"), F.max("words").alias("words")
    )
    single = by_hash.filter("low = high").join(located, ["phrase_hash", "words"])
    found = single.select("lang_key", "phrase", "n")
    # Of N phrases about N**2 / 2**65 pairs meet, so this list is short at any size.
    clashes = by_hash.filter("low <> high").select("phrase_hash").toArrow()["phrase_hash"].to_numpy()
    if len(clashes):
        again = spell_phrases(texts, longest, table, bits, clashes.view(np.uint64))
        found = found.unionByName(again.filter(often))
    return found


def words_per_language(texts: DataFrame) -> DataFrame:
    """``(lang_key, total)``: how many words each language has."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch["lang_key"].to_numpy()
            keys, totals = np.unique(words_of(batch["text"], language, []).language, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(totals)], ["lang_key", "total"])

    return texts.mapInArrow(count, "lang_key long, total long").groupBy("lang_key").agg(F.sum("total").alias("total"))


def _joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def score_phrases(phrases: DataFrame, total: DataFrame) -> DataFrame:
    """Add to phrases of two words or more the score of their weakest cut.

    A cut's score is a thousand times the phrase's count over the one expected if both parts
    came independently.  The arithmetic is exact; equal cuts go to the shortest first part.
    """
    words = F.split("phrase", " ")
    size = F.size(words)
    cuts = phrases.filter(size > 1).select(
        "lang_key", "phrase", "n", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut")
    ).withColumns({
        "begin": _joined(words, F.lit(1), F.col("cut")),
        "rest": _joined(words, F.col("cut") + 1, size - F.col("cut")),
    })
    begins = phrases.select("lang_key", F.col("phrase").alias("begin"), F.col("n").alias("n_begin"))
    rests = phrases.select("lang_key", F.col("phrase").alias("rest"), F.col("n").alias("n_rest"))
    known = cuts.join(begins, ["lang_key", "begin"]).join(rests, ["lang_key", "rest"]).join(total, "lang_key")
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("n", "total", "n_begin", "n_rest")}
    scored = known.withColumns({
        "over": (wide["n"] * wide["total"] * F.lit(1000).cast("decimal(4,0)")).cast("decimal(38,0)"),
        "under": (wide["n_begin"] * wide["n_rest"]).cast("decimal(38,0)"),
    }).withColumn("score", F.expr("over div under"))
    weakest = F.min(F.struct("score", "cut", "n_begin", "n_rest")).alias("weakest")
    return scored.groupBy("lang_key", "phrase", "n", "total").agg(weakest).select(
        "lang_key", "phrase", "n", "total", "weakest.score", "weakest.n_begin", "weakest.n_rest"
    )


def absorbed_phrases(phrases: DataFrame, percent: int) -> DataFrame:
    """Phrases that come inside one longer phrase at least ``percent`` of the time."""
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    inner = (
        phrases.filter(size > 2).select("lang_key", "phrase", "n", F.explode(F.sequence(F.lit(2), size - 1)).alias("length"))
        .select("lang_key", "phrase", "n", "length", F.explode(F.sequence(F.lit(1), size - F.col("length") + 1)).alias("at"))
        .select("lang_key", _joined(words, F.col("at"), F.col("length")).alias("phrase"), "n")
        .groupBy("lang_key", "phrase").agg(F.max("n").alias("n_longer"))
    )
    return phrases.join(inner, ["lang_key", "phrase"]).filter(F.col("n_longer") * 100 >= F.col("n") * percent)


def mine_collocations(
    docs: DataFrame,
    min_count: int = 100,
    longest: int = 5,
    absorb: int = 100,
    top: int = 2000,
    bits: int = 64,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of every language, strongest first.

    Words are what stands between spaces and tabs, with A-Z in lower case; phrases don't pass
    line breaks or the marks ``. , ; : ! ?``.  A phrase needs ``min_count`` occurrences, and is
    left out if one longer phrase accounts for ``absorb`` percent of them.  Returns ``lang``, ``rank`` from
    1, ``phrase``, ``n``, the counts ``n_begin`` and ``n_rest`` of both parts at the weakest
    cut, ``total`` (words of the language) and ``score``.  ``bits`` shortens the fingerprint, to
    test what happens when phrases share one.

    A null language counts as ``und``.  A null or empty text has no words.  Repeated rows
    count as often as they come.  Ties go to the more frequent phrase, then by its bytes.  An
    empty table gives an empty result.
    """
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(
        F.col(text_col).cast("string").alias("text"), F.xxhash64(lang).alias("lang_key"),
        F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(1 << PORTION_BITS)).alias("portion"),
    ).filter("text <> ''")
    phrases = stored(frequent_phrases(texts, min_count, longest, bits), "phrases")
    scored = stored(score_phrases(phrases, stored(words_per_language(texts), "totals")), "scored")
    kept = scored.join(absorbed_phrases(scored, absorb), ["lang_key", "phrase"], "left_anti")
    best = [F.desc("score"), F.desc("n"), F.asc("phrase")]
    part = Window.partitionBy("lang_key", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*best)
    ranked = kept.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang_key").orderBy(*best)))
    names = docs.select(lang.alias("lang")).distinct().withColumn("lang_key", F.xxhash64("lang"))
    return ranked.filter(F.col("rank") <= top).join(names, "lang_key").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "n", "n_begin", "n_rest", "total", "score"
    )
