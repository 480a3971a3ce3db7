"""From raw documents to token counts: a training corpus in five stages.

Toxic documents go, then exact copies, then near copies.  What is left is mixed to the
sources' weights and encoded.  Every stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchline.llm.exact_dedup import drop_exact_duplicates
from touchline.llm.mixing import mixed_documents
from touchline.llm.queries import TOXIC_FROM, digest_tokens, tokenizer_file
from touchline.llm.simhash import drop_near_duplicates
from touchline.llm.tables import read_table, stored
from touchline.llm.toxicity import drop_toxic_documents, labelled_texts, train_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that a model trained on all labels scores as toxic."""
    model = train_toxicity(labelled_texts(docs, read_table(spark, data_dir, "labels")))
    return drop_toxic_documents(docs, model, TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle=3, max_distance=2)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents until every source has its share of the words."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of the documents."""
    return digest_tokens(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, each written before the next reads it."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
