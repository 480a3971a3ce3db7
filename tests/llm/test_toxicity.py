import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm.tables import read_table
from touchline.llm.toxicity import (
    DECAY, LENGTH, LandmarkKernel, ToxicityModel, _codes, drop_toxic_documents, labelled_texts, score_toxicity,
    subsequence_kernel, train_toxicity,
)

from .rows import ODD, prose, table


def plain_kernel(s, t):
    """Sum over all pairs of equal subsequences of the decay per letter they span."""
    def spans(w):
        return [("".join(w[i] for i in p), p[-1] - p[0] + 1) for p in combinations(range(len(w)), LENGTH)]

    return sum(DECAY ** (a + b) for u, a in spans(s) for v, b in spans(t) if u == v)


def test_kernel_matches_its_definition():
    left, right = ["idiot", "banana", "id-i0t", "abc", "ananas"], ["idiom", "bandana", "idiot", "abcd", "nanna"]
    found = subsequence_kernel(_codes(left), _codes(right))
    assert found == pytest.approx([plain_kernel(s, t) for s, t in zip(left, right)], rel=1e-4)


def test_gapped_words_stay_close():
    values = LandmarkKernel(["worthless"]).texts(["w o r t h l e s s", "worth-less", "WORTHLESS!", "weather", ""])
    assert (values[:3, 0] > 0.4).all() and values[3, 0] == values[4, 0] == 0


def test_scores_on_held_out_labels(spark, sf_mid):
    docs = read_table(spark, sf_mid.replace("sf0.01", "sf0.1"), "documents")
    labelled = docs.join(read_table(spark, sf_mid.replace("sf0.01", "sf0.1"), "labels"), "doc_id").repartition(8)
    model = train_toxicity(labelled.filter("doc_id % 4 != 1"), sample=3000)
    test = labelled.filter("doc_id % 4 = 1")
    rows = score_toxicity(test, model).join(test.select("doc_id", "toxic"), "doc_id").toPandas()
    toxic, clean = rows.score[rows.toxic == 1], rows.score[rows.toxic == 0]
    above = np.mean([(s > clean).mean() + (s == clean).mean() / 2 for s in toxic])
    assert above > 0.93 and (clean < 0.3).mean() > 0.97 and (toxic >= 0.3).mean() > 0.7


# The insults of the labelled English texts.
INSULTS = re.compile("trash|pathetic|idiot|worthless|disgusting|stupid|clown|loser|scum|moron", re.I)


def disguised(word, pick):
    """``word`` with one letter masked or two marks inserted."""
    at = pick.randrange(1, len(word))
    if pick.random() < 0.5:
        return word[:at] + pick.choice("*#0") + word[at + 1 :]
    end = pick.randrange(at, len(word))
    return f"{word[:at]}-{word[at:end]}-{word[end:]}"


def test_disguised_insults_count(spark, sf_mid):
    """The disguises are made up for the test."""
    folder = sf_mid.replace("sf0.01", "sf0.1")
    labelled = read_table(spark, folder, "documents").join(read_table(spark, folder, "labels"), "doc_id").repartition(8)
    model = train_toxicity(labelled.filter("doc_id % 4 != 1"), sample=3000)
    pick = random.Random(6)
    test = labelled.filter("doc_id % 4 = 1 AND toxic = 1").select("doc_id", "text").collect()
    rows = [(r.doc_id, INSULTS.sub(lambda m: disguised(m[0], pick), r.text)) for r in test if INSULTS.search(r.text)]
    assert len(rows) > 50
    scores = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), model).toPandas().score
    assert (scores >= 0.3).mean() >= 0.9


def test_odd_rows_and_missing_classes(spark):
    """Insults are made up for the test."""
    texts = ODD + [prose(i, 30) for i in range(40)] + [prose(i, 30) + " blurgwit " + prose(i, 5) for i in range(40)]
    docs = table(spark, texts).withColumn("toxic", F.col("text").contains("blurgwit").cast("int"))
    rows = {r.doc_id: r.score for r in score_toxicity(docs, train_toxicity(docs)).collect()}
    assert len(rows) == len(texts)
    assert all((rows[i] > 0.5) == ("blurgwit" in (t or "")) for i, t in enumerate(texts))
    one_class = train_toxicity(docs.filter("toxic = 0"))
    assert score_toxicity(docs, one_class).filter("score > 0.01").count() == 0
    assert score_toxicity(docs.limit(0), train_toxicity(docs.limit(0))).count() == 0


def test_ids_with_a_toxic_text_are_dropped(spark):
    """The insult is made up for the test."""
    texts = ["all is well", "what a blurgwit", None, "fine", "a blurgwit again", "also fine", "blurgwit"]
    ids = [0, 1, 2, 3, 3, None, None]
    docs = spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string")
    model = ToxicityModel(["blurgwit"], np.array([20.0]), -5.0)
    left = drop_toxic_documents(docs, model, 0.3)
    assert left.columns == docs.columns
    # Of id 3 one text is toxic, so both rows go; rows without an id stay.
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in left.collect()) == [
        (False, 0, "all is well"), (False, 2, ""), (True, 0, "also fine"), (True, 0, "blurgwit")
    ]


def test_texts_are_not_shuffled_to_meet_labels_or_scores(spark, capsys):
    docs = table(spark, [prose(i, 20) for i in range(3000)])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "4k")
    try:
        used = labelled_texts(docs, labels, sample=100)
        left = drop_toxic_documents(docs, ToxicityModel(["blurgwit"], np.array([20.0]), -5.0), 0.3)
        capsys.readouterr()
        used.explain()
        left.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
    finally:
        spark.conf.set(setting, before)
    first = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(100)
    assert sorted(used.collect()) == sorted(docs.join(first, "doc_id").select("doc_id", "text", "toxic").collect())
    assert left.count() == 3000
