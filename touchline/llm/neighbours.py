"""Quality by nearest neighbours: a text is as good as the labelled texts most like it.

Texts are described by their letter triples, which show shouting, symbols between words and
tables as well as words, and by how well they compress, which shows repetition.  Latent semantic analysis of the labelled
texts turns this into short vectors in which triples that come together count as one.
The labelled vectors go to every task.  There each document is compared with all of them,
block by block, and the closest vote, each with the weight of its cosine.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import documents, small_batches

# Letter triples are counted in so many slots; further slots say how well a text compresses.
SLOTS, REPEATING = 4096, 17
RANK = 64
NEIGHBOURS = 7
# Texts compared at a time, and letters whose triples are counted at a time.
BLOCK = 256
RUN = 1 << 20
# What stands before and after a text, so that even an empty one has a triple.
BEFORE, AFTER = b"\x02\n", b"\n\x03"


def repetition(text: bytes) -> np.ndarray:
    """How much ``text`` repeats itself, in half powers of two of the size it compresses to.

    A value between two steps counts for both, so texts that differ little stay close.
    """
    step = 2 * np.log2(len(zlib.compress(text, 1)) / (len(text) + 8)) + 14
    step = min(max(step, 0.0), REPEATING - 1.001)
    out = np.zeros(REPEATING, np.float32)
    out[int(step)], out[int(step) + 1] = 1 - step % 1, step % 1
    return out


def describe(text: bytes) -> np.ndarray:
    """The logarithm of how often each slot's letter triples occur, and the repetition."""
    letters = np.frombuffer(BEFORE + text + AFTER, np.uint8)
    counts = np.zeros(SLOTS, np.int64)
    for low in range(0, len(letters) - 2, RUN):
        part = letters[low : low + RUN + 2].astype(np.uint32)
        code = (part[:-2] << 16 | part[1:-1] << 8 | part[2:]) * np.uint32(2654435761)
        counts += np.bincount(code >> np.uint32(20), minlength=SLOTS)
    return np.concatenate([np.log1p(counts).astype(np.float32), repetition(text)])


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _terms(described: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weighted triples and repetition, each with half the say."""
    return _unit(np.hstack([_unit(described[:, :SLOTS] * weights), _unit(described[:, SLOTS:])]))


@dataclass(frozen=True)
class Neighbourhood:
    """Labelled vectors, and how to place other texts among them."""

    weights: np.ndarray  # of each slot
    basis: np.ndarray  # (slots and repetition, rank)
    vectors: np.ndarray  # (labelled, rank), unit length
    labels: np.ndarray
    share: float  # of label 1

    def place(self, described: np.ndarray) -> np.ndarray:
        return _unit(_terms(described, self.weights) @ self.basis)

    def vote(self, described: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The share of label 1 among the nearest labelled texts, by cosine."""
        if not len(self.vectors):
            return np.full(len(described), self.share)
        cosines = self.place(described) @ self.vectors.T
        k = min(neighbours, len(self.vectors))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 1e-6).astype(np.float64)
        return (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def latent_basis(rows: np.ndarray, rank: int, rounds: int = 8) -> np.ndarray:
    """The leading right singular vectors of ``rows``, by subspace iteration from a fixed start."""
    rank = min(rank, *rows.shape)
    basis = np.random.default_rng(0).standard_normal((rows.shape[1], min(rank + 16, rows.shape[1])))
    for _ in range(rounds):
        basis, _ = np.linalg.qr(rows.T @ (rows @ basis))
    _, _, turn = np.linalg.svd(rows @ basis, full_matrices=False)
    return (basis @ turn.T)[:, :rank].astype(np.float32)


def learn_neighbourhood(
    docs: DataFrame, labels: DataFrame, sample: int = 4000, id_col: str = "doc_id", text_col: str = "text"
) -> Neighbourhood:
    """Place the texts that ``labels(doc_id, quality)`` speaks of.

    At most ``sample`` labels are used, those with the smallest hash of their id.  Null labels
    are left out.  Repeated texts count once, or once for each label if they have both.
    Without any label every text scores one half.
    """
    mix = F.xxhash64("doc_id")
    chosen = (
        labels.filter("quality IS NOT NULL AND doc_id IS NOT NULL")
        .select("doc_id", F.col("quality").cast("int").alias("label")).distinct().orderBy(mix, "doc_id", "label").limit(sample)
    )
    chosen = (
        documents(docs, id_col, text_col).join(F.broadcast(chosen), "doc_id")
        .select(F.xxhash64("text").alias("key"), "label", "text").dropDuplicates(["key", "label"])
    )

    def describe_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [describe(t).tobytes() for t in batch["text"].cast(pa.binary()).to_pylist()]
            columns = [batch["key"], batch["label"], pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "label", "described"])

    with small_batches(docs.sparkSession):
        rows = chosen.mapInArrow(describe_all, "key long, label int, described binary").toArrow()
    rows = rows.sort_by([("key", "ascending"), ("label", "ascending")])
    labels = rows["label"].to_numpy().astype(np.float64)
    if not len(labels):
        return Neighbourhood(np.zeros(SLOTS), np.zeros((0, 0)), np.zeros((0, 0)), labels, 0.5)
    described = np.frombuffer(b"".join(rows["described"].to_pylist()), np.float32).reshape(len(labels), -1)
    # Triples that most texts have tell little.
    having = (described[:, :SLOTS] > 0).sum(axis=0)
    weights = (np.log((1 + len(labels)) / (1 + having)) + 0.1).astype(np.float32)
    basis = latent_basis(_terms(described, weights), RANK)
    vectors = _unit(_terms(described, weights) @ basis)
    return Neighbourhood(weights, basis, vectors, labels, float(labels.mean()))


def score_by_neighbours(
    docs: DataFrame, known: Neighbourhood, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, score)`` for every row, from 0 to 1; higher is likelier to be of quality.

    A null text counts as empty; an empty one is closest to the shortest labelled texts.  An
    empty table gives an empty result.
    """
    rows = documents(docs, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), BLOCK):
                block = batch.slice(low, BLOCK)
                texts = block["text"].cast(pa.binary()).to_pylist()
                votes = shared.value.vote(np.stack([describe(t) for t in texts]))
                yield pa.RecordBatch.from_arrays([block["doc_id"], pa.array(votes, pa.float64())], ["doc_id", "score"])

    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(score, f"doc_id {id_type}, score double")
