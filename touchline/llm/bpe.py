"""Byte-pair encoding that encodes shared passages once.

A rolling hash cuts every text into chunks at places that depend on the nearby characters
alone, so a passage is cut alike wherever it stands, and its chunks are encoded once per
task and then looked up.  Documents that share a line are first brought to the same task.

A chunk's own encoding can be wrong at its ends, where a word may be cut in two.  Each join
is repaired by encoding it again, widened on both sides to the next place where the
encodings of left and right part agree with that of the whole: between a word and the space,
line break or wide punctuation mark after it, which no token crosses.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import documents

WINDOW = 12
# One place in 2**CUT_BITS is a cut, so chunks have about a thousand characters.
CUT_BITS = 10
MIN_CHUNK = 64
# Characters of chunks that a task remembers, and that it encodes at a time.
CACHE_CHARS = 8_000_000
ENCODE_CHARS = 500_000

# How byte-level BPE splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
AFTER_WORD = " \n。，、！？；："
AGREED = re.compile(rf"(?<=\w)(?=[ \n])|(?<=[^\W_])(?=[{AFTER_WORD}])")
# Longer pieces, such as a million spaces in a row, are more than the fast encoder can take.
LONGEST_PIECE = 20_000
ODD = np.uint64(0x9E3779B97F4A7C15)


def cut_points(text: str) -> list[int]:
    """Where the rolling hash over the last ``WINDOW`` characters cuts ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    n = len(codes) - WINDOW
    if n <= 0:
        return []
    rolled = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        rolled *= ODD
        rolled += codes[i : i + n]
    cuts, last = [], 0
    for at in (np.flatnonzero(rolled * ODD >> np.uint64(64 - CUT_BITS) == 0) + WINDOW).tolist():
        if at - last >= MIN_CHUNK:
            cuts.append(at)
            last = at
    return cuts


def pieces(text: str) -> list[str]:
    """``text`` as chunks and the repaired joins between them.

    Encoding the pieces one by one gives the encoding of the whole text.  A chunk without a
    place where encodings agree becomes part of the join.
    """
    out, done, joining, agreed = [], 0, 0, 0
    for cut in [*cut_points(text), len(text)]:
        if joining and agreed <= cut:
            out.append(text[done:agreed])
            done, joining = agreed, 0
        if cut == len(text):
            break
        if not joining:
            last = _last_agreed(text, done, cut)
            if last > done:
                out.append(text[done:last])
                done = last
            joining = cut
            following = AGREED.search(text, cut)
            agreed = following.start() if following else len(text) + 1
    if done < len(text):
        out.append(text[done:])
    return out


def _last_agreed(text: str, low: int, high: int) -> int:
    """The last place in ``low..high`` where encodings agree, or ``low``."""
    for at in range(high, low, -1):
        if text[at : at + 1] in AFTER_WORD and AGREED.match(text, at):
            return at
    return low


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: printable ones
    for themselves, the rest for 256 and up, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_tokenizer(path: str):
    """The byte-level BPE tokenizer in the JSON file ``path``.

    Its merges must stand in the order of their ids, which makes an id the rank of its merge.
    The strings of special tokens count as these wherever a text has them.
    """
    from tiktoken import Encoding

    with open(path, encoding="utf-8") as file:
        described = json.load(file)
    special = {t["content"]: t["id"] for t in described["added_tokens"]}
    byte = byte_characters()
    vocabulary = described["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in described["model"]["merges"]]
    ids = [vocabulary[left + right] for left, right in merges]
    if described["pre_tokenizer"]["type"] != "ByteLevel" or described["normalizer"] or ids != sorted(ids):
        raise ValueError(f"not a plain byte-level BPE tokenizer: {path}")
    ranks = {bytes(byte[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class ChunkEncoder:
    """Encodes texts piece by piece and remembers the pieces, within a bound."""

    def __init__(self, tokenizer_path: str):
        self.path = tokenizer_path
        self.tokenizer = load_tokenizer(tokenizer_path)
        self.known: dict[str, np.ndarray] = {}
        self.chars = 0

    @cached_property
    def patient(self):
        from tokenizers import Tokenizer

        plain = Tokenizer.from_file(self.path)
        plain.no_truncation()
        plain.no_padding()
        return plain

    def _encode(self, piece: str) -> np.ndarray:
        if len(piece) > LONGEST_PIECE:
            return np.array(self.patient.encode(piece, add_special_tokens=False).ids, np.int32)
        return self.tokenizer.encode_to_numpy(piece, allowed_special="all").astype(np.int32)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.chars > CACHE_CHARS:
            self.known, self.chars = {}, 0
        parts = [pieces(t) for t in texts]
        for piece in {p for ps in parts for p in ps}.difference(self.known):
            self.known[piece] = self._encode(piece)
            self.chars += len(piece)
        none = np.zeros(0, np.int32)
        return [np.concatenate([self.known[p] for p in ps]) if ps else none for ps in parts]


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """``texts`` in runs of about ``ENCODE_CHARS`` characters."""
    run, chars = [], 0
    for text in texts:
        run.append(text)
        chars += len(text)
        if chars >= ENCODE_CHARS:
            yield run
            run, chars = [], 0
    if run:
        yield run


def encode_documents(
    docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", decode: bool = False
) -> DataFrame:
    """``(doc_id, ids)``: every text's token ids, as the tokenizer gives them for the whole.

    With ``decode`` the same tasks also turn the ids back into text, as ``decoded``.
    ``tokenizer_path`` names a file of a byte-level BPE tokenizer that every executor can
    open.  A null or empty text has no ids.  An empty table gives an empty result.
    """
    columns = ["doc_id", "ids", *["decoded"] * decode]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ChunkEncoder(tokenizer_path)
        for batch in batches:
            at = 0
            for texts in _groups(batch.column("text").to_pylist()):
                ids = encoder.encode(texts)
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                out = [batch.column("doc_id").slice(at, len(texts)), lists]
                if decode:
                    out.append(pa.array([encoder.tokenizer.decode(i.tolist()) for i in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(out, columns)
                at += len(texts)

    rows = documents(docs, id_col, text_col)
    # Documents that share their smallest line hash come together; a range holds part of a
    # group that is too large for one task.
    line = F.array_min(F.transform(F.split("text", "\n"), lambda part: F.xxhash64(part)))
    together = rows.repartitionByRange(line, "doc_id")
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return together.mapInArrow(encode, f"doc_id {id_type}, ids array<int>" + ", decoded string" * decode)


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, to the columns of ``encoded``."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load_tokenizer(tokenizer_path)
        for batch in batches:
            yield pd.Series([tokenizer.decode(ids.tolist()) for ids in batch], dtype=object)

    return encoded.withColumn("decoded", decode("ids"))
