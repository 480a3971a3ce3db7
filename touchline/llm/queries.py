"""The document operators applied to the ``documents`` table of a data folder.

Each function takes ``(spark, data_dir)`` and returns one row per document, unless it says
otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.bpe import encode_documents
from touchline.llm.collocations import mine_collocations
from touchline.llm.exact_dedup import exact_duplicates
from touchline.llm.licenses import scan_licenses
from touchline.llm.mixing import mix_sources
from touchline.llm.neighbours import learn_neighbourhood, score_by_neighbours
from touchline.llm.pii import find_personal_data
from touchline.llm.quality import judge_quality
from touchline.llm.secrets import RULES as SECRET_RULES
from touchline.llm.secrets import scan_secrets
from touchline.llm.sharding import balanced_shards
from touchline.llm.simhash import near_duplicates
from touchline.llm.spans import count_kind, span_list
from touchline.llm.tables import read_table, scratch_path, stored
from touchline.llm.toxicity import labelled_texts, score_toxicity, train_toxicity
from touchline.llm.whitening import whiten_embeddings

TOXIC_FROM = 0.3
GOOD_FROM = 0.3


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def digest_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token count and digests of ids and decoded text of every document, as a stored table."""
    decoded = encode_documents(docs, tokenizer_path, decode=True)
    digests = decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    return stored(digests, "digests")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document: token count and digests, to compare encodings by."""
    return digest_tokens(read_table(spark, data_dir, "documents"), tokenizer_file())


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License notices in every document, to decide what may be trained on."""
    found = scan_licenses(read_table(spark, data_dir, "documents"))
    names = F.array_distinct(F.transform("found", lambda f: f["license"]))
    return found.select(
        "doc_id", F.size("found").cast("long").alias("n_notices"), F.array_join(names, ",").alias("licenses"),
        F.array_max(F.transform("found", lambda f: f["containment"])).alias("containment"),
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of one another, white space aside, and which one stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def _base_digest(spans: Column) -> Column:
    return F.sha2(span_list(spans), 256).alias("base_sha256")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials, access keys and long hexadecimal strings in every document.

    Each run starts a ledger of its own, so it scans all texts.
    """
    found = scan_secrets(read_table(spark, data_dir, "documents"), scratch_path(spark, "ledger"))
    return found.select(
        "doc_id", *[count_kind(F.col("spans"), r.kind).alias(f"n_{r.kind}") for r in SECRET_RULES],
        _base_digest(F.col("spans")), span_list(F.col("spans")).alias("spans"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards with row counts at most one apart, equal texts together where they fit."""
    return balanced_shards(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints link up within two bits."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training, to measure the scores on."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labels."""
    docs, held_out = read_table(spark, data_dir, "documents"), _held_out(4, 2)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = train_toxicity(labelled_texts(docs, labels))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def document_neighbour_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, by the vote of labelled texts like it.

    Four fifths of the labels take part.
    """
    docs, held_out = read_table(spark, data_dir, "documents"), _held_out(5, 0)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    known = learn_neighbourhood(docs, labels)
    scores = stored(score_by_neighbours(docs, known), "votes")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sixteen leading whitened components of every usable vector, one row each."""
    found = whiten_embeddings(read_table(spark, data_dir, "embeddings"))
    # Null where the squared distance of a very large table passes 64 bits.
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2000 strongest fixed phrases, one row each."""
    return mine_collocations(read_table(spark, data_dir, "documents")).select(
        "lang", "rank", "phrase", F.col("n").alias("a"), F.col("n_begin").alias("l"), F.col("n_rest").alias("r"),
        F.col("total").alias("n"), "score",
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from every document."""
    return mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken"
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and the terms that would reveal it."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    every = F.sort_array(F.concat(F.coalesce("entities", F.array()), F.coalesce("terms", F.array())))
    return found.select(
        "doc_id", *[count_kind(F.col("entities"), k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
        _base_digest(F.col("entities")), span_list(every).alias("spans"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and a keep-or-drop verdict for every document, by the standards of its source."""
    return judge_quality(read_table(spark, data_dir, "documents"))
