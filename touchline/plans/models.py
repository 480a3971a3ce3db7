"""Learned and fitted views of the funnel: propensity scores, spend response, forecasts, segments.

Features are built with DataFrame aggregations (visit history before each lead comes
from the running sums of :mod:`touchline.operators.sequence`, never from a lead x visit
product) and models are Spark ML estimators, so training is distributed too.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.config import LOST_STATUS, PAID_MEDIA, WON_STATUS
from touchline.functions import day_of, epoch_seconds, is_paid, is_won
from touchline.operators.sequence import running_maxima, running_sums, time_slot

SEED = 42


def channel_of(source: str = "source", medium: str = "medium"):
    """Paid channel label 'source/medium', trimmed and lower-cased so spelling variants agree."""
    return F.concat_ws("/", F.lower(F.trim(F.col(source))), F.lower(F.trim(F.col(medium))))


def lead_history_features(sessions: DataFrame, leads: DataFrame, media: Iterable[str] = PAID_MEDIA) -> DataFrame:
    """Per lead: its visitor's visit history up to the lead's creation, and the lead's format.

    Counts of all and of paid visits before the lead (log-scaled), days since the first
    visit, the channel of the latest paid visit at or before the lead, and the course
    format.  Visits and leads share one timeline per visitor, a visit sorting before a
    lead of the same instant; the counts are running sums and the latest paid visit a
    running maximum, never a lead x visit product.
    """
    paid = is_paid("medium", media)
    with_lead = leads.select("visitor_id").distinct()
    visits = sessions.where(F.col("visit_date").isNotNull()).join(with_lead, "visitor_id", "left_semi").select(
        "visitor_id",
        F.col("visit_date").alias("ts"),
        F.lit(0).alias("kind"),
        F.lit(1).cast("long").alias("is_visit"),
        F.coalesce(paid.cast("long"), F.lit(0).cast("long")).alias("is_paid_visit"),
        F.lit(None).cast("string").alias("lead_id"),
        F.lit(None).cast("string").alias("learning_format"),
        F.when(paid, F.struct(F.col("visit_date").alias("t"), channel_of().alias("channel"))).alias("paid_visit"),
        F.struct((-epoch_seconds("visit_date")).alias("t")).alias("first_visit"),
    )
    lead_rows = leads.where(F.col("created_at").isNotNull()).select(
        "visitor_id",
        F.col("created_at").alias("ts"),
        F.lit(1).alias("kind"),
        F.lit(0).cast("long").alias("is_visit"),
        F.lit(0).cast("long").alias("is_paid_visit"),
        "lead_id",
        "learning_format",
        F.lit(None).cast("struct<t:timestamp_ntz,channel:string>").alias("paid_visit"),
        F.lit(None).cast("struct<t:double>").alias("first_visit"),
    )
    timeline = visits.unionByName(lead_rows).withColumn("slot", time_slot("ts"))
    order = [F.col("ts").asc(), F.col("kind").asc()]
    counted = running_sums(timeline, "visitor_id", "slot", order, ["is_visit", "is_paid_visit"])
    counted = running_maxima(
        counted, "visitor_id", "slot", order, {"last_paid": "paid_visit", "first_seen": "first_visit"}
    )
    at_lead = counted.where(F.col("kind") == 1)
    return at_lead.select(
        "lead_id",
        F.log1p(F.col("cum_is_visit").cast("double")).alias("log_visits"),
        F.log1p(F.col("cum_is_paid_visit").cast("double")).alias("log_paid_visits"),
        F.coalesce((epoch_seconds("ts") + F.col("first_seen.t")) / F.lit(86400.0), F.lit(-1.0)).alias(
            "days_since_first_visit"
        ),
        F.coalesce(F.col("last_paid.channel"), F.lit("(no paid visit)")).alias("last_paid_channel"),
        F.coalesce(F.col("learning_format"), F.lit("(none)")).alias("learning_format"),
    )


LEAD_NUMERIC = ("log_visits", "log_paid_visits", "days_since_first_visit")
LEAD_CATEGORICAL = ("learning_format", "last_paid_channel")


def _stored(spark: SparkSession, df: DataFrame, root: str) -> DataFrame:
    location = os.path.join(root, "features")
    df.write.mode("overwrite").parquet(location)
    return spark.read.parquet(location)


def _classifier_pipeline(numeric: list[str], categorical: list[str]):
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler

    stages = []
    encoded = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec"))
        encoded.append(f"{c}_vec")
    stages.append(VectorAssembler(inputCols=numeric, outputCol="num"))
    stages.append(StandardScaler(inputCol="num", outputCol="num_scaled"))
    stages.append(VectorAssembler(inputCols=["num_scaled", *encoded], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01))
    return Pipeline(stages=stages)


def _probability():
    from pyspark.ml.functions import vector_to_array

    return vector_to_array(F.col("probability")).getItem(1)


def _held_out_auc(model, test: DataFrame) -> float:
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction", metricName="areaUnderROC")
    return float(evaluator.evaluate(model.transform(test)))


def lead_win_propensity(
    spark: SparkSession,
    sessions: DataFrame,
    leads: DataFrame,
    root: str,
    media: Iterable[str] = PAID_MEDIA,
) -> tuple[DataFrame, float]:
    """Probability that each open lead is won, learned from closed leads.

    Trains a logistic regression on 80% of closed leads (won = 1, lost = 0), reports the
    area under the ROC curve on the other 20%, saves the fitted model under ``root`` and
    writes the scores of open leads.  Returns (scores, held-out AUC).
    """
    features = lead_history_features(sessions, leads, media)
    # Stored once: training passes, evaluation and scoring all start from these files.
    labelled = _stored(spark, leads.select("lead_id", "status_id").join(features, on="lead_id", how="inner"), root)
    closed = labelled.where(F.col("status_id").isin(WON_STATUS, LOST_STATUS)).withColumn(
        "label", is_won("status_id").cast("double")
    )
    open_leads = labelled.where(~F.col("status_id").isin(WON_STATUS, LOST_STATUS))
    train, test = closed.randomSplit([0.8, 0.2], seed=SEED)
    model = _classifier_pipeline(list(LEAD_NUMERIC), list(LEAD_CATEGORICAL)).fit(train)
    auc = _held_out_auc(model, test)
    model.write().overwrite().save(os.path.join(root, "model"))
    spark.createDataFrame([("lead_win_propensity", "held_out_auc", auc)], "model string, metric string, value double").write.mode(
        "overwrite"
    ).parquet(os.path.join(root, "metrics"))
    scores = model.transform(open_leads).select("lead_id", _probability().alias("p_won"))
    scores.write.mode("overwrite").parquet(os.path.join(root, "scores"))
    return spark.read.parquet(os.path.join(root, "scores")), auc


def visitor_features(sessions: DataFrame, media: Iterable[str] = PAID_MEDIA) -> DataFrame:
    """Per visitor: visit counts, paid share, active days, sources, span and recency of activity."""
    # Days and sources are few per visitor, so they travel as small sets.  Pages can be many:
    # they are counted apart, which copies no visit for the other counts.
    day = day_of("visit_date")
    activity = sessions.groupBy("visitor_id").agg(
        F.count(F.lit(1)).cast("double").alias("visits"),
        F.count_if(is_paid("medium", media)).cast("double").alias("paid_visits"),
        F.size(F.collect_set(day)).cast("double").alias("active_days"),
        F.size(F.collect_set("source")).cast("double").alias("sources"),
        F.min(day).alias("_first"),
        F.max(day).alias("_last"),
    )
    pages = sessions.groupBy("visitor_id").agg(F.countDistinct("landing_page").cast("double").alias("pages"))
    per_visitor = activity.join(pages, "visitor_id")
    return per_visitor.select(
        "visitor_id",
        "visits",
        "paid_visits",
        (F.col("paid_visits") / F.col("visits")).alias("paid_share"),
        "active_days",
        "sources",
        "pages",
        F.coalesce(F.datediff("_last", "_first").cast("double"), F.lit(0.0)).alias("span_days"),
    )


def visitor_lead_propensity(
    spark: SparkSession,
    sessions: DataFrame,
    leads: DataFrame,
    root: str,
    media: Iterable[str] = PAID_MEDIA,
) -> tuple[DataFrame, float]:
    """Probability that a visitor without a lead leaves one, learned from visits alone.

    Label: the visitor has a lead.  Trained on 80% of visitors, AUC reported on the rest;
    returns (scores of visitors without a lead, held-out AUC).
    """
    features = visitor_features(sessions, media)
    with_lead = leads.select("visitor_id").distinct().withColumn("_has", F.lit(1.0))
    labelled = _stored(
        spark,
        features.join(with_lead, on="visitor_id", how="left").withColumn("label", F.coalesce(F.col("_has"), F.lit(0.0))),
        root,
    )
    train, test = labelled.randomSplit([0.8, 0.2], seed=SEED)
    numeric = ["visits", "paid_visits", "paid_share", "active_days", "sources", "pages", "span_days"]
    model = _classifier_pipeline(numeric, []).fit(train)
    auc = _held_out_auc(model, test)
    spark.createDataFrame([("visitor_lead_propensity", "held_out_auc", auc)], "model string, metric string, value double").write.mode(
        "overwrite"
    ).parquet(os.path.join(root, "metrics"))
    unlabelled = labelled.where(F.col("label") == 0.0)
    scores = model.transform(unlabelled).select("visitor_id", _probability().alias("p_lead"))
    scores.write.mode("overwrite").parquet(os.path.join(root, "scores"))
    return spark.read.parquet(os.path.join(root, "scores")), auc


def spend_response_fit(sessions: DataFrame, feeds: list[DataFrame], media: Iterable[str] = PAID_MEDIA, min_days: int = 3) -> DataFrame:
    """Per channel, the least-squares line ln(1 + visits) = intercept + elasticity * ln(spend).

    Fitted in closed form by the SQL regression aggregates, so each channel's fit is one
    partial-then-final aggregate over its days; r2 is the coefficient of determination.
    """
    from touchline.sources.tables import union_feeds

    channel = ["utm_source", "utm_medium"]
    spend = (
        union_feeds([f.select(*channel, "campaign_date", "daily_spent") for f in feeds])
        .groupBy(*channel, day_of("campaign_date").alias("day"))
        .agg(F.sum("daily_spent").alias("spend"))
        .where(F.col("spend") > 0)
    )
    visits = (
        sessions.where(is_paid("medium", media) & F.col("visit_date").isNotNull())
        .groupBy(F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"), day_of("visit_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    points = spend.join(visits, on=[*channel, "day"], how="left").select(
        *channel,
        F.log(F.col("spend").cast("double")).alias("x"),
        F.log1p(F.coalesce(F.col("visits"), F.lit(0)).cast("double")).alias("y"),
    )
    fit = points.groupBy(*channel).agg(
        F.count(F.lit(1)).alias("days"),
        F.regr_slope("y", "x").alias("elasticity"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("r2"),
    )
    return fit.where(F.col("days") >= min_days)


def daily_revenue_forecast(leads: DataFrame, horizon: int = 14, won_status: int = WON_STATUS) -> DataFrame:
    """Forecast daily won revenue for the ``horizon`` days after the last lead.

    Model: a least-squares linear trend over calendar days plus a weekday offset (the
    mean residual of that weekday), floored at zero.  Trend and offsets are aggregates;
    future days are generated from the last observed day.  Also returns the fitted value
    of every past day, so the error of the fit can be read beside the forecast.
    """
    daily = (
        leads.where(is_won("status_id", won_status) & F.col("created_at").isNotNull())
        .groupBy(day_of("created_at").alias("day"))
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("double").alias("revenue"))
    )
    won_day = F.when(is_won("status_id", won_status), day_of("created_at"))
    bounds = leads.agg(F.min(won_day).alias("first"), F.max(day_of("created_at")).alias("last")).where("first IS NOT NULL")
    # Every calendar day from the first won lead to the last lead, revenue 0 where none was won.
    days = bounds.select(F.explode(F.sequence("first", "last")).alias("day"))
    series = days.join(daily, on="day", how="left").select(
        "day", F.unix_date("day").cast("double").alias("t"), F.coalesce("revenue", F.lit(0.0)).alias("revenue")
    )
    trend = series.agg(
        F.covar_samp("t", "revenue").alias("_cov"), F.var_samp("t").alias("_var"),
        F.avg("t").alias("_mt"), F.avg("revenue").alias("_mr"),
    )
    slope = F.coalesce(F.col("_cov") / F.nullif(F.col("_var"), F.lit(0.0)), F.lit(0.0))
    # Trend coefficients are one-row aggregates used as scalar subqueries.
    b = trend.select(slope).scalar()
    a = trend.select(F.col("_mr") - slope * F.col("_mt")).scalar()
    line = a + b * F.unix_date("day").cast("double")
    # Seven rows at most: one mean residual per weekday, broadcast by construction.
    weekday = series.groupBy(F.dayofweek("day").alias("wd")).agg(F.avg(F.col("revenue") - line).alias("offset"))
    future = bounds.select(F.explode(F.sequence(F.date_add("last", 1), F.date_add("last", horizon))).alias("day"))
    both = series.select("day", "revenue", F.lit(False).alias("is_forecast")).unionByName(
        future.select("day", F.lit(None).cast("double").alias("revenue"), F.lit(True).alias("is_forecast"))
    )
    scored = both.join(F.broadcast(weekday), on=F.dayofweek("day") == F.col("wd"), how="left")
    value = line + F.coalesce(F.col("offset"), F.lit(0.0))
    return scored.select("day", "is_forecast", "revenue", F.greatest(value, F.lit(0.0)).alias("forecast_revenue"))


def visitor_segments(
    spark: SparkSession, sessions: DataFrame, leads: DataFrame, root: str, k: int = 4, media: Iterable[str] = PAID_MEDIA
) -> DataFrame:
    """Assign every visitor to one of ``k`` behaviour segments (k-means on scaled features).

    Features: visits, paid share, active days, distinct sources, activity span, leads and
    won leads, log-scaled where counts are heavy-tailed.  They are stored under ``root`` once,
    as scaling, clustering and the assignment each read them.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    visits = visitor_features(sessions, media)
    lead_counts = leads.groupBy("visitor_id").agg(
        F.count(F.lit(1)).cast("double").alias("leads"),
        F.count(F.when(is_won("status_id"), F.lit(1))).cast("double").alias("won_leads"),
    )
    features = visits.join(lead_counts, on="visitor_id", how="left").na.fill(0.0, ["leads", "won_leads"])
    logged = _stored(spark, features.select(
        "visitor_id",
        *[F.log1p(c).alias(f"log_{c}") for c in ("visits", "active_days", "sources", "span_days", "leads", "won_leads")],
        "paid_share",
        "visits",
        "leads",
        "won_leads",
    ), root)
    cols = ["log_visits", "log_active_days", "log_sources", "log_span_days", "log_leads", "log_won_leads", "paid_share"]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="segment", k=k, seed=SEED),
        ]
    )
    model = pipeline.fit(logged)
    return model.transform(logged).select("visitor_id", F.col("segment").cast("int"), "visits", "leads", "won_leads")
