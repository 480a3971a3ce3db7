"""Secret scans over a ledger of texts that were scanned before.

Documents are paths and texts are blobs, addressed by their SHA-256.  The ledger keeps which
blob was scanned under which version of which rule, and what was found.  A run scans only
the pairs of blob and rule version that the ledger lacks, each blob once however many
documents hold it, and joins the findings back to every document.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.spans import Rule, find_spans, spans_by_text
from touchline.llm.tables import documents, join_same, stored

ASSIGNMENT = (
    r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)

RULES = [
    # A named credential with a value of six characters or more.
    Rule("assign", ASSIGNMENT, lambda hit: F.length(F.regexp_extract(hit, ASSIGNMENT, 2)) >= 6),
    # An access key id of twenty characters or more.
    Rule("access", r"AKIA[A-Z0-9]{16,}+"),
    # A run of 24 or more lower-case hexadecimal digits.
    Rule("hex", r"[0-9a-f]{24,}+"),
]

SCANNED = "blob string, kind string, version int"
FINDINGS = "blob string, kind string, version int, rank int, start bigint, end bigint"


def _ledger_part(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A ledger table, empty before its first run; any other read error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scan_secrets(
    docs: DataFrame, ledger: str, rules: list[Rule] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Secrets in every document: ``doc_id``, ``blob`` and ``spans`` (start, rank, end, kind).

    ``ledger`` is a folder that every executor reaches; it is made on the first run.  Findings
    are written before the blobs are marked as scanned.  A run that breaks off in between
    scans them again, and findings that are there twice count once.

    One row per input row, with null ``spans`` where nothing was found.  A null text counts
    as empty.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = documents(docs, id_col, text_col).withColumn("blob", F.sha2("text", 256))
    paths = stored(rows.select("doc_id", "blob"), "paths")
    versions = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    pairs = paths.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).select("blob", "doc_id", F.inline(versions))
    due = stored(
        pairs.join(_ledger_part(spark, f"{ledger}/scanned", SCANNED), ["blob", "kind", "version"], "left_anti"),
        "due",
    )
    # One document stands for each blob that is due, so copies are not scanned again.
    chosen = due.groupBy("blob", "doc_id").agg(F.collect_set("kind").alias("kinds"))
    unseen = join_same(rows, chosen, ["doc_id", "blob"]).select(F.col("blob").alias("doc_id"), "text", "kinds")
    found = find_spans(unseen, rules, wanted=F.col("kinds"))
    version = F.create_map(*[F.lit(x) for r in rules for x in (r.kind, r.version)])
    found.select(
        F.col("doc_id").alias("blob"), "kind", version[F.col("kind")].alias("version"), "rank",
        F.col("start").cast("long").alias("start"), F.col("end").cast("long").alias("end"),
    ).write.mode("append").parquet(f"{ledger}/findings")
    due.select("blob", "kind", "version").write.mode("append").parquet(f"{ledger}/scanned")

    current = F.broadcast(spark.createDataFrame([(r.kind, r.version) for r in rules], "kind string, version int"))
    findings = _ledger_part(spark, f"{ledger}/findings", FINDINGS).join(current, ["kind", "version"])
    return paths.join(spans_by_text(findings, ["blob"]), "blob", "left").select("doc_id", "blob", "spans")
