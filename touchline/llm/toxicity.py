"""Toxicity scores from a string-kernel support vector machine.

The subsequence kernel counts the letter sequences that two words share in order, gaps
allowed but each skipped letter costing a factor ``DECAY``.  So ``id-i0t`` stays close to
``idiot`` where exact matching loses it.  Comparing every word with every training word is
out of the question.  Nyström's method compares them with a few landmark words only and maps
those kernel values to the space the machine is trained in.

A text is the sum of its words: its value for a landmark grows with the number of words
close to it.  Landmarks are the words that set toxic training texts apart.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.tables import documents, stored

# Length of the shared sequences, and the price of each letter that they span.
LENGTH = 4
DECAY = 0.9
# Longer words are compared in overlapping pieces of this length.
LONGEST = 24
# A word counts fully for a landmark from the second value on, and not at all up to the first.
# With one letter masked or two inserted, half of all insults have 0.46 or more to their plain
# form; of 20,000 clean words the closest has 0.23 on average.
CHANCE, DISGUISED = 0.25, 0.4
# Words that lack more of a landmark's letters are other words, not disguises.
SHARED = 0.75
CACHE_WORDS = 400_000
# Labelled rows that a machine is trained on, at most.
SAMPLE = 8000
# Letters spelled out one by one, as in "i d i o t".
SPELLED = re.compile(r"(?<!\S)\w(?:[ .*_-]\w){3,}(?!\S)")
EDGES = re.compile(r"^[\W_]+|[\W_]+$")


def words_of(text: str) -> list[str]:
    """The lower-case words of ``text``, spelled-out ones joined, long ones in pieces."""
    lower = text.lower()
    words = lower.split()
    words += [re.sub(r"[\W_]", "", m) for m in SPELLED.findall(lower)]
    return words


def _parts(word: str) -> list[str]:
    word = "^" + EDGES.sub("", word)
    if len(word) <= LONGEST:
        return [word]
    return [word[i : i + LONGEST] for i in range(0, len(word) - LONGEST // 2, LONGEST // 2)]


def _codes(words: list[str]) -> np.ndarray:
    """Words as rows of code points, padded with -1."""
    width = max(map(len, words), default=1)
    out = np.full((len(words), width), -1, np.int32)
    for i, w in enumerate(words):
        out[i, : len(w)] = np.frombuffer(w.encode("utf-32-le", "surrogatepass"), np.uint32)
    return out


def subsequence_kernel(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The kernel of each row of ``left`` with the same row of ``right``.

    ``prefix[k][b]`` sums, over the shared sequences of length ``k`` that end before the
    current places, ``DECAY`` to the number of letters from their start to these places.
    """
    rows, wide = left.shape[0], right.shape[1]
    total = np.zeros(rows, np.float32)
    prefix = np.zeros((LENGTH, wide + 1, rows), np.float32)
    prefix[0] = 1
    for a in range(left.shape[1]):
        letter = left[:, a]
        same = (letter[:, None] == right) & (letter >= 0)[:, None]
        if not same.any():
            prefix[1:] *= DECAY
            continue
        hit = same.T.astype(np.float32)
        total += DECAY**2 * (prefix[LENGTH - 1, :-1] * hit).sum(axis=0)
        for k in range(LENGTH - 1, 0, -1):
            gain = DECAY**2 * prefix[k - 1, :-1] * hit
            run = np.zeros(rows, np.float32)
            prefix[k] *= DECAY
            for b in range(wide):
                run = run * DECAY + gain[b]
                prefix[k, b + 1] += run
    return total


def closeness(kernel: np.ndarray) -> np.ndarray:
    """Kernel values from 0 for chance likeness to 1 for the same word, disguised or not."""
    return np.clip((kernel - CHANCE) / (DISGUISED - CHANCE), 0, 1)


class LandmarkKernel:
    """Kernel values of texts with a few landmark words, remembering words within a bound."""

    def __init__(self, landmarks: list[str]):
        self.codes = [_codes(["^" + z]) for z in landmarks]
        self.own = np.array([subsequence_kernel(c, c)[0] for c in self.codes])
        self.letters = [np.unique(c, return_counts=True) for c in self.codes]
        self.known: dict[str, int] = {}
        self.rows: list[np.ndarray] = []

    def between(self, parts: list[str]) -> np.ndarray:
        """Normalised kernel of every part with every landmark.

        Parts without ``SHARED`` of a landmark's letters, in any order, are not close to it.
        """
        out = np.zeros((len(parts), len(self.codes)), np.float32)
        codes = _codes(parts)
        used = np.zeros(len(parts), bool)
        candidates = []
        counts: dict[int, np.ndarray] = {}
        for letters, times in self.letters:
            shared = np.zeros(len(parts), np.int32)
            for letter, n in zip(letters.tolist(), times.tolist()):
                if letter not in counts:
                    counts[letter] = (codes == letter).sum(axis=1, dtype=np.int32)
                shared += np.minimum(counts[letter], n)
            candidates.append(np.flatnonzero(shared >= max(LENGTH, SHARED * times.sum())))
            used[candidates[-1]] = True
        own = np.ones(len(parts), np.float32)
        own[used] = subsequence_kernel(codes[used], codes[used])
        for j, rows in enumerate(candidates):
            if len(rows):
                right = np.broadcast_to(self.codes[j], (len(rows), self.codes[j].shape[1]))
                out[rows, j] = subsequence_kernel(codes[rows], right)
        return out / np.sqrt(np.maximum(own, 1e-12)[:, None] * self.own)

    def _learn(self, words: list[str]) -> None:
        parts = [_parts(w) for w in words]
        flat = [p for ps in parts for p in ps]
        values = np.concatenate([self.between(flat[i : i + 20_000]) for i in range(0, len(flat), 20_000)])
        starts = np.cumsum([0, *map(len, parts[:-1])])
        best = np.maximum.reduceat(values, starts, axis=0)
        best = closeness(best)
        for word, row, some in zip(words, best, best.any(axis=1)):
            self.known[word] = len(self.rows) if some else -1
            if some:
                self.rows.append(row)

    def texts(self, texts: list[str]) -> np.ndarray:
        """One row per text: log of 1 plus the summed values of its words."""
        if len(self.known) > CACHE_WORDS:
            self.known, self.rows = {}, []
        words = [words_of(t) for t in texts]
        new = list({w for ws in words for w in ws}.difference(self.known))
        if new:
            self._learn(new)
        out = np.zeros((len(texts), len(self.codes)), np.float32)
        for i, ws in enumerate(words):
            close = [r for r in map(self.known.__getitem__, ws) if r >= 0]
            if close:
                out[i] = np.sum([self.rows[r] for r in close], axis=0)
        return np.log1p(out)


@dataclass(frozen=True)
class ToxicityModel:
    landmarks: list[str]
    weights: np.ndarray  # of the kernel values, Nyström's map included
    bias: float


def spread_out(words: list[str], most: int, limit: float = 0.5) -> list[str]:
    """The first ``most`` of ``words`` that are no near variants of an earlier one."""
    alike = LandmarkKernel(words).between(["^" + w for w in words]) if words else None
    chosen: list[int] = []
    for i in range(len(words)):
        if len(chosen) < most and not (alike[i, chosen] > limit).any():
            chosen.append(i)
    return [words[i] for i in chosen]


def _kernel_values(docs: DataFrame, landmarks: list[str]) -> DataFrame:
    @F.pandas_udf("array<float>")
    def values(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kernel = LandmarkKernel(landmarks)
        for texts in batches:
            runs = [kernel.texts(texts.iloc[i : i + 200].tolist()) for i in range(0, len(texts), 200)]
            yield pd.Series([row for run in runs for row in run])

    return docs.withColumn("kernel", values("text"))


def _fit_svm(x: np.ndarray, y: np.ndarray, cost: float) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss, by Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    sign, w = 2.0 * y - 1, np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    each = cost * np.where(y == 1, (y == 0).sum() / max(1, (y == 1).sum()), 1.0)
    for _ in range(50):
        inside = sign * (x @ w) < 1
        a, c = x[inside], each[inside]
        new = np.linalg.solve(ridge + (a * c[:, None]).T @ a, (a * c[:, None]).T @ sign[inside])
        if np.allclose(new, w, atol=1e-8):
            break
        w = new
    return w


def _fit_sigmoid(f: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn decision values into probabilities (Platt scaling)."""
    x, w = np.column_stack([f, np.ones(len(f))]), np.zeros(2)
    target = np.where(y == 1, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * w)
        w = w + step
        if np.abs(step).max() < 1e-8:
            break
    return float(w[0]), float(w[1])


def _sampled_ids(labelled: DataFrame, sample: int) -> DataFrame:
    """The ids of the ``sample`` labelled rows with the smallest hash of their id."""
    mixed = labelled.filter("toxic IS NOT NULL").select("doc_id", F.xxhash64("doc_id").alias("mix"))
    return mixed.orderBy("mix", "doc_id").limit(sample).select("doc_id").distinct()


def labelled_texts(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``(doc_id, text, toxic)`` of the rows that :func:`train_toxicity` uses of ``docs``.

    They are chosen by id before any text is read, so no text is shuffled to meet its label.
    """
    labels = labels.select("doc_id", "toxic")
    ids = stored(_sampled_ids(docs.select("doc_id").join(labels, "doc_id"), sample), "sampled_ids")
    used = labels.join(F.broadcast(ids), "doc_id").distinct()
    return docs.select("doc_id", "text").join(F.broadcast(used), "doc_id")


def train_toxicity(
    labelled: DataFrame, landmarks: int = 32, sample: int = SAMPLE, cost: float = 1.0
) -> ToxicityModel:
    """Fit the machine to ``labelled(doc_id, text, toxic)``.

    At most ``sample`` rows are used, those with the smallest hash of their id; rows without
    a label are left out.  Without both classes in them every text scores the share of toxic
    rows.
    """
    texts = stored(
        labelled.join(F.broadcast(_sampled_ids(labelled, sample)), "doc_id")
        .select("text", F.xxhash64("text").alias("text_key"), F.col("toxic").cast("int").alias("toxic"))
        .filter("text IS NOT NULL AND toxic IS NOT NULL").distinct(),
        "training",
    )
    rows = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic, clean = rows.get(1, 0), rows.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel([], np.zeros(0), 30.0 if toxic else -30.0)

    # Words and their beginnings: an insult may come with many endings.
    words = texts.select("toxic", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"), "text_key")
    starts = F.array_distinct(F.array("word", *[F.left("word", F.lit(n)) for n in range(4, 8)]))
    counts = (
        words.filter(F.length("word").between(4, LONGEST - 1))
        .select("toxic", "text_key", F.explode(starts).alias("word")).distinct()
        .groupBy("word").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    )
    # Those that toxic texts have at least five times as often, most frequent first.
    marked = counts.filter(F.col("t") * clean > 5 * F.col("c") * toxic)
    marked = marked.orderBy(F.col("t").desc(), F.length("word").desc(), "word").limit(20 * landmarks)
    names = spread_out([r["word"] for r in marked.collect()], landmarks)

    found = _kernel_values(texts, names).select("kernel", "toxic").collect()
    x = np.array([r["kernel"] for r in found], np.float64)
    y = np.array([r["toxic"] for r in found])
    kernel = LandmarkKernel(names)
    among = closeness(kernel.between(["^" + z for z in names])).astype(np.float64)
    value, vector = np.linalg.eigh((among + among.T) / 2)
    whiten = vector / np.sqrt(np.maximum(value, 0.05)) @ vector.T
    w = _fit_svm(x @ whiten, y, cost)
    weights, bias = whiten @ w[:-1], w[-1]
    slope, offset = _fit_sigmoid(x @ weights + bias, y)
    return ToxicityModel(names, weights * slope, float(bias * slope + offset))


def _scorer(model: ToxicityModel) -> Callable[[str], Column]:
    weights, bias, landmarks = model.weights, model.bias, model.landmarks

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kernel = LandmarkKernel(landmarks)
        for texts in batches:
            out = [np.zeros(0)]
            for i in range(0, len(texts), 200):
                values = kernel.texts(texts.iloc[i : i + 200].tolist())
                out.append(1 / (1 + np.exp(-np.clip(values @ weights + bias, -30, 30))))
            yield pd.Series(np.concatenate(out))

    return score


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, score)`` for every row, from 0 to 1; higher is likelier toxic.

    A null text counts as empty and scores as a text without any close word does.  An empty
    table gives an empty result.
    """
    return documents(docs, id_col, text_col).select("doc_id", _scorer(model)("text").alias("score"))


def drop_toxic_documents(
    docs: DataFrame, model: ToxicityModel, toxic_from: float, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``docs`` without the ids that have a text scoring ``toxic_from`` or more.

    Rows are dropped where they are scored, so texts are not shuffled to meet their scores.
    Only ids that come more than once are looked up, as another of their texts may be toxic.
    Rows without an id stay.
    """
    repeated = stored(docs.groupBy(id_col).count().filter("count > 1").select(id_col), "repeated_ids")
    again = score_toxicity(docs.join(repeated, id_col, "left_semi"), model, id_col, text_col)
    toxic = stored(again.filter(F.col("score") >= toxic_from).select(F.col("doc_id").alias(id_col)).distinct(), "toxic_ids")
    score = _scorer(model)(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    clean = docs.filter(F.col(id_col).isNull() | (score < toxic_from))
    return clean.join(toxic, id_col, "left_anti").select(docs.columns)
