"""Personal data, and the terms that would give it away.

Patterns find the protected entities: e-mail addresses, IP addresses, card and phone numbers.
Hiding them alone can be too little, because a word that the corpus uses with one entity and
nowhere else still reveals it.  How much of an entity ``e`` a term ``t`` reveals is their
pointwise mutual information as a share of the entity's own information,

    disclosure = log(n(t,e) * N / (n(t) * n(e))) / log(N / n(e)),

with ``n`` counting documents: 0 for unrelated terms, 1 for a term that occurs only with the
entity.  Terms over one threshold are generalised, over a higher one removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.components import connected_components
from touchline.llm.spans import Rule, find_spans, spans_by_text
from touchline.llm.tables import documents, join_same, stored


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits of ``value`` pass the Luhn checksum."""
    digits = F.split(F.reverse(_digits(value)), "")

    def part(digit: Column, i: Column) -> Column:
        doubled = digit.try_cast("int") * (1 + i % 2)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.transform(digits, part), F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


# Possessive quantifiers and the look-behinds keep the search linear on very long texts; the
# matches are those of the plain patterns.
RULES = [
    Rule("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Rule(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda hit: hit.rlike(r"^(?:0*+(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])?(?:\.|$)){4}$"),
    ),
    Rule(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        lambda hit: F.length(_digits(hit)).between(12, 19) & _luhn(hit),
    ),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda hit: F.length(_digits(hit)).between(9, 15)),
]

# A term is a run of four or more letters.
TERM = r"\p{L}{4,}+"
# Bands of three hashes each; near copies that share nine pairs in ten agree in one of six
# with a probability over 99.9 %.
BANDS = 6
SKETCH = 32


def _without_addresses(text: str) -> Column:
    """The text without e-mail addresses, the only entities with letters in them."""
    address = next(r.pattern for r in RULES if r.kind == "email")
    return F.when(F.contains(text, F.lit("@")), F.regexp_replace(text, address, " ")).otherwise(F.col(text))


def copy_groups(rows: DataFrame) -> DataFrame:
    """``(text_key, n, copies)``: how many rows have a text, and how many it or a near copy.

    Near copies share most pairs of neighbouring terms, and so at least one of ``BANDS``
    bands of the smallest hashes of these pairs.  Different texts share hardly any pair,
    however small the vocabulary.
    """
    terms = rows.select("text_key", F.regexp_extract_all("text", F.lit(TERM), F.lit(0)).alias("terms"))
    hashes = F.transform("terms", lambda t, i: F.xxhash64(t, F.get("terms", i + 1)))
    # The lowest hashes stand for all.  Exclusive or with a constant puts them in another order.
    lowest = F.slice(F.sort_array(F.array_distinct(hashes)), 1, SKETCH)
    low = [
        F.array_min(F.transform("hashes", lambda h: h.bitwiseXOR(F.xxhash64(F.lit(k))))) for k in range(3 * BANDS)
    ]
    bands = F.array(*[F.xxhash64(F.lit(k), *low[3 * k : 3 * k + 3]) for k in range(BANDS)])
    texts = stored(
        terms.withColumn("hashes", lowest).select("text_key", F.when(F.size("hashes") > 0, bands).alias("bands"))
        .groupBy("text_key", "bands").agg(F.count(F.lit(1)).alias("n")),
        "texts",
    )
    members = texts.select("text_key", F.posexplode("bands").alias("band", "low"))
    first = members.groupBy("band", "low").agg(F.min("text_key").alias("first"), F.max("text_key").alias("last"))
    links = members.join(first.filter("first != last"), ["band", "low"])
    parts = connected_components(links.select(F.col("text_key").alias("a"), F.col("first").alias("b")))
    grouped = texts.join(parts, F.col("text_key") == F.col("node"), "left").select(
        "text_key", "n", F.coalesce("component", "text_key").alias("group")
    )
    copies = grouped.groupBy("group").agg(F.sum("n").alias("copies"))
    return stored(grouped.join(copies, "group").select("text_key", "n", "copies"), "copies")


def revealing_terms(
    rows: DataFrame, entities: DataFrame, min_documents: int = 3, generalise_at: float = 0.7, remove_at: float = 0.9
) -> DataFrame:
    """The documents' terms that disclose an entity.

    ``rows`` holds ``doc_id``, ``text`` and ``text_key``; ``entities`` holds ``text_key`` and
    ``value``.  A term may stand anywhere in a document, outside addresses.  A document and
    its near copies count as one in all numbers, each with an equal share, and a term needs
    ``min_documents`` in common with the entity.  Returns ``(doc_id, text_key, term,
    disclosure, action)``.
    """
    copies = copy_groups(rows)
    n_all = copies.agg(F.sum(F.col("n") / F.col("copies"))).first()[0] or 0.0
    # Rounded, since the order of a sum of shares must not decide.
    counted = F.round(F.sum("share"), 6)
    holders = entities.select("text_key", "value").distinct().join(copies, "text_key")
    n_entity = (
        holders.withColumn("share", F.col("n") / F.col("copies")).groupBy("value").agg(counted.alias("n_entity"))
        .filter(F.col("n_entity") >= min_documents)
    )
    held = stored(
        holders.join(n_entity, "value").select("text_key", "value", "n_entity", (1 / F.col("copies")).alias("share")),
        "held",
    )

    def most(n: Column) -> Column:
        """The documents that a term can be in and still disclose an entity with ``n``: the
        formula's bound for a term that is in all of these."""
        return F.pow(F.lit(n_all), F.lit(1 - generalise_at)) * F.pow(n, F.lit(generalise_at)) + 1e-3

    words = F.array_distinct(F.regexp_extract_all(_without_addresses("text"), F.lit(TERM), F.lit(0)))
    spoken = rows.select("doc_id", "text_key", F.explode(words).alias("term"))
    repeated = copies.filter("copies > 1").select("text_key", (1 / F.col("copies")).alias("share"))
    widest = F.lit(held.agg(F.max("n_entity")).first()[0]).cast("double")
    n_term = stored(
        rows.select("text_key", words.alias("words")).join(repeated, "text_key", "left")
        .select(F.coalesce("share", F.lit(1.0)).alias("share"), F.explode("words").alias("term"))
        .groupBy("term").agg(counted.alias("n_term"))
        .filter((F.col("n_term") >= min_documents) & (F.col("n_term") <= most(widest))),
        "rare",
    )
    together = (
        rows.join(held.select("text_key").distinct(), "text_key", "left_semi")
        .select("text_key", F.explode(words).alias("term")).join(n_term, "term")
        .join(held, (rows["text_key"] == held["text_key"]) & (F.col("n_term") <= most(F.col("n_entity"))))
        .groupBy("value", "term", "n_term", "n_entity").agg(counted.alias("n_both"))
        .filter(F.col("n_both") >= min_documents)
    )
    shared = F.log(F.col("n_both") * n_all / (F.col("n_term") * F.col("n_entity")))
    own = F.log(F.lit(n_all) / F.col("n_entity"))
    terms = stored(
        together.withColumn("disclosure", F.when(own > 0, F.least(F.lit(1.0), shared / own)).otherwise(0.0))
        .groupBy("term").agg(F.max("disclosure").alias("disclosure"))
        .filter(F.col("disclosure") >= generalise_at)
        .withColumn("action", F.when(F.col("disclosure") >= remove_at, "remove").otherwise("generalise")),
        "terms",
    )
    return spoken.join(terms, "term")


def find_personal_data(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **thresholds
) -> DataFrame:
    """Personal data and revealing terms in every document.

    Returns one row per input row: ``doc_id``, ``entities`` (spans of the patterns) and
    ``terms`` (spans of the revealing terms outside them, of kind ``generalise`` or
    ``remove``), both arrays of (start, rank, end, kind) or null.  ``thresholds`` are those of
    ``revealing_terms``.

    A null text counts as empty.  An empty table gives an empty result.
    """
    rows = documents(docs, id_col, text_col)
    keyed = rows.withColumn("text_key", F.xxhash64("text"))
    entities = stored(find_spans(rows, RULES), "entities")
    listed = stored(
        revealing_terms(keyed, entities, **thresholds).groupBy("doc_id", "text_key", "action")
        .agg(F.array_join(F.sort_array(F.collect_set("term")), "|").alias("terms")),
        "listed",
    )
    keys = ["doc_id", "text_key"]
    actions = ["generalise", "remove"]
    pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.col("terms"), F.lit(r")(?!\p{L})"))
    revealed = find_spans(
        keyed.join(listed, keys).select("doc_id", "text", "action", "terms"),
        [Rule(a, pattern) for a in actions],
        wanted=F.array("action"),
        first_rank=len(RULES),
    )
    by_text = spans_by_text(entities, keys).withColumnRenamed("spans", "entities")
    by_term = spans_by_text(revealed, keys).withColumnRenamed("spans", "terms")
    outside = F.filter(
        "terms",
        lambda t: ~F.exists(
            F.coalesce("entities", F.array()), lambda e: (e["start"] < t["end"]) & (t["start"] < e["end"])
        ),
    )
    found = by_text.join(by_term, keys, "full").withColumn("terms", outside)
    return join_same(keyed.select(*keys), found, keys, "left").select("doc_id", "entities", "terms")


def sanitise(text: Column, entities: Column, terms: Column) -> Column:
    """``text`` with entities as their kind in brackets, terms generalised to their first
    letter or removed."""
    spans = F.sort_array(F.concat(F.coalesce(entities, F.array()), F.coalesce(terms, F.array())))

    def label(s: Column) -> Column:
        initial = F.concat(F.substring(text, s["start"].cast("int") + 1, F.lit(1)), F.lit("."))
        return (
            F.when(s["kind"] == "remove", F.lit("")).when(s["kind"] == "generalise", initial)
            .otherwise(F.concat(F.lit("["), s["kind"], F.lit("]")))
        )

    def step(done: Column, s: Column) -> Column:
        kept = F.substring(text, done["at"].cast("int") + 1, (s["start"] - done["at"]).cast("int"))
        return F.when(s["start"] < done["at"], done).otherwise(
            F.struct(F.concat(done["out"], kept, label(s)).alias("out"), s["end"].alias("at"))
        )

    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))
    return F.aggregate(
        spans, start, step,
        lambda done: F.concat(done["out"], F.substring(text, done["at"].cast("int") + 1, F.length(text))),
    )
