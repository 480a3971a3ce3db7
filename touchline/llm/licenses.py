"""License notices, found by MinHash over overlapping windows and verified by their words.

Notices and texts are compared by shingles of five words.  A text's shingles that no notice
has can't make a match and are dropped where the text is read.  The rest falls into windows
that overlap by half and are at least twice as long as a notice, so some window holds all
of it.  Windows and notices meet where any of their MinHash bands agree, and a notice counts
as found when the window contains enough of its shingles.

A band is one MinHash value.  A window is at most four times as long as its notice, so one
that contains 80 % of it has a Jaccard similarity of 0.2 or more, and 32 bands find it with
a probability of ``1 - 0.8**32``, over 99.9 %; with nothing else in the window it is 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.tables import documents, join_same, stored

SHINGLE = 5
BANDS = 32

GNU = {
    "GPL-2.0": ("General", "2"), "GPL-3.0": ("General", "3"), "LGPL-2.0": ("Library General", "2"),
    "LGPL-2.1": ("Lesser General", "2.1"), "LGPL-3.0": ("Lesser General", "3"), "AGPL-3.0": ("Affero General", "3"),
}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# Usual notices of common licenses: the short reference and the start of the full notice.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("ISC", "Licensed under the ISC License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("BSD-4-Clause", "All advertising materials mentioning features or use of this software must display the following acknowledgement"),
    ("GPL", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("MPL-1.1", "subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("EPL-1.0", "under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    *[(code, f"licensed under the GNU {name} Public License, version {v}") for code, (name, v) in GNU.items()],
    *[
        (code, f"modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation, either version {v} of the License")
        for code, (name, v) in GNU.items()
    ],
    *[(f"CC-{code}-{v}", f"Licensed under CC {code} {v}") for code in CREATIVE_COMMONS for v in ("3.0", "4.0")],
    *[
        (f"CC-{code}-{v}", f"licensed under a Creative Commons {name} {v} {kind} License")
        for code, name in CREATIVE_COMMONS.items() for v, kind in (("3.0", "Unported"), ("4.0", "International"))
    ],
]
# The license that a source file's tag names.
TAG = r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]+)"


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``shingles``, the place and hash of each; shorter texts are left out.

    Words are runs of letters and digits in lower case.
    """
    words = F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    shingles = F.transform(
        F.sequence(F.lit(0), F.size("words") - SHINGLE),
        lambda i: F.struct(i.alias("at"), F.xxhash64(*[F.get("words", i + k) for k in range(SHINGLE)]).alias("hash")),
    )
    split = texts.withColumn("words", words).filter(F.size("words") >= SHINGLE)
    return split.withColumn("shingles", shingles).drop("text", "words")


def _lowest(hashes: Column, seed: int) -> Column:
    return F.array_min(F.transform(hashes, lambda h: F.xxhash64(F.lit(seed), h)))


def _bands(hashes: Column) -> Column:
    """The smallest value of the set under each of ``BANDS`` hash functions, with its band."""
    return F.array(*[F.struct(F.lit(k).alias("band"), _lowest(hashes, k).alias("low")) for k in range(BANDS)])


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """``(notice, license, stride, hashes)``; ``stride`` is the shortest power of two that is
    no shorter than the notice."""
    table = spark.createDataFrame([(i, *n) for i, n in enumerate(notices)], "notice int, license string, text string")
    return _with_shingles(table).select(
        "notice", "license", F.pow(2.0, F.ceil(F.log2(F.size("shingles")))).cast("int").alias("stride"),
        F.array_distinct("shingles.hash").alias("hashes"),
    )


def _stands(notice: Column) -> Column:
    """Whether no other notice of the document explains the same shingles better."""

    def better(other: Column) -> Column:
        rank = [F.struct(n["containment"], F.size(n["evidence"])) for n in (other, notice)]
        return (rank[0] > rank[1]) & (F.size(F.array_except(notice["evidence"], other["evidence"])) == 0)

    return ~F.exists("notices", better)


def scan_licenses(
    docs: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    min_containment: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """License notices in every document.

    Returns one row per input row: ``doc_id`` and ``found``, an array of (license, notice,
    containment) in order, empty where there is none.  Where all that speaks for one notice
    speaks more strongly for another, such as the next version of the license, only the other
    counts.  Licenses named by an SPDX tag have the notice -1.  Notices under five words are
    never found.  A null text counts as empty.  An empty table gives an empty result.
    """
    spark = docs.sparkSession
    # As many rows as there are notices, which are given.
    known = notice_table(spark, notices).collect()
    vocabulary = sorted({h for n in known for h in n["hashes"]})
    strides = sorted({n["stride"] for n in known})
    table = F.broadcast(
        spark.createDataFrame([tuple(n) for n in known], "notice int, license string, stride int, hashes array<long>")
    )
    tags = F.array_distinct(F.regexp_extract_all("text", F.lit(TAG)))
    rows = documents(docs, id_col, text_col).withColumns({"text_key": F.xxhash64("text"), "tags": tags})
    hits = F.filter("shingles", lambda s: s["hash"].isin(vocabulary))
    near = stored(_with_shingles(rows.drop("tags")).select("doc_id", "text_key", F.inline(hits)).distinct(), "shingles")
    windows = (
        near.withColumn("stride", F.explode(F.array(*map(F.lit, strides))))
        .withColumn("window", F.explode(F.array(F.floor(F.col("at") / F.col("stride")), F.floor(F.col("at") / F.col("stride")) - 1)))
        .groupBy("doc_id", "text_key", "stride", "window").agg(F.collect_set("hash").alias("held"))
    )
    wanted = table.select("stride", "notice", "license", "hashes", F.inline(_bands(F.col("hashes"))))
    candidates = (
        windows.select("*", F.inline(_bands(F.col("held"))))
        .join(F.broadcast(wanted), ["stride", "band", "low"])
        .select("doc_id", "text_key", "license", "notice", "held", "hashes", "window").distinct()
    )
    evidence = F.array_intersect("held", "hashes")
    notices = (
        candidates.select("doc_id", "text_key", "license", "notice", evidence.alias("evidence"), F.size("hashes").alias("size"))
        .withColumn("containment", F.size("evidence") / F.col("size")).filter(F.col("containment") >= min_containment)
        .groupBy("doc_id", "text_key", "license", "notice").agg(F.max(F.struct("containment", "evidence")).alias("best"))
        .groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("license", "notice", "best.*")).alias("notices"))
    )
    found = notices.select("doc_id", "text_key", F.filter("notices", _stands).alias("notices"))
    every = join_same(rows.select("doc_id", "text_key", "tags"), found, ["doc_id", "text_key"], "left")
    tagged = F.transform(
        "tags", lambda t: F.struct(t.alias("license"), F.lit(-1).alias("notice"), F.lit(1.0).alias("containment"))
    )
    plain = F.transform(F.coalesce("notices", F.array()), lambda n: F.struct(n["license"], n["notice"], n["containment"]))
    return every.select("doc_id", F.sort_array(F.concat(plain, tagged)).alias("found"))
