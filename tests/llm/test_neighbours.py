import numpy as np
from pyspark.sql import functions as F

from touchline.llm.neighbours import describe, latent_basis, learn_neighbourhood, score_by_neighbours
from touchline.llm.tables import read_table

from .rows import ODD, prose, table


def test_votes_match_a_plain_search(spark):
    texts = ODD + [prose(i, 60) for i in range(60)] + [prose(i, 60).upper() for i in range(20)]
    docs = table(spark, texts).withColumn("quality", (F.lower("text") != F.col("text")).cast("int"))
    known = learn_neighbourhood(docs, docs)
    scores = {r.doc_id: r.score for r in score_by_neighbours(docs, known).collect()}
    assert len(scores) == len(texts)
    for i, text in enumerate(texts):
        place = known.place(describe((text or "").encode())[None])[0]
        cosines = [float(place @ v) for v in known.vectors]
        nearest = sorted(range(len(cosines)), key=lambda j: -cosines[j])[:7]
        weight = [max(cosines[j], 1e-6) for j in nearest]
        plain = sum(w * known.labels[j] for w, j in zip(weight, nearest)) / sum(weight)
        tied = abs(cosines[nearest[-1]] - sorted(cosines)[-8]) < 1e-5
        assert tied or abs(scores[i] - plain) < 1e-4


def test_basis_holds_the_leading_directions():
    rows = np.random.default_rng(2).standard_normal((80, 50)) @ np.diag(0.7 ** np.arange(50))
    _, _, v = np.linalg.svd(rows)
    basis = latent_basis(rows, 5)
    assert np.allclose(np.abs(np.sum(v[:5].T * basis, axis=0)), 1, atol=1e-3)


def test_held_out_labels(spark, sf_mid):
    folder = sf_mid.replace("sf0.01", "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    known = learn_neighbourhood(docs, labels.filter("doc_id % 5 <> 1"), sample=2500)
    test = docs.join(labels.filter("doc_id % 5 = 1"), "doc_id")
    rows = score_by_neighbours(test, known).join(test.select("doc_id", "quality"), "doc_id").toPandas()
    good, bad = rows.score[rows.quality == 1], rows.score[rows.quality == 0]
    assert (good >= 0.3).mean() > 0.98 and (bad < 0.3).mean() > 0.9


def test_odd_rows_and_missing_labels(spark):
    docs = table(spark, ODD)
    unlabelled = learn_neighbourhood(docs, docs.withColumn("quality", F.lit(None).cast("int")))
    assert {r.score for r in score_by_neighbours(docs, unlabelled).collect()} == {0.5}
    one = learn_neighbourhood(docs, docs.limit(1).withColumn("quality", F.lit(1)))
    assert {r.score for r in score_by_neighbours(docs, one).collect()} == {1.0}
    assert score_by_neighbours(docs.limit(0), one).count() == 0
