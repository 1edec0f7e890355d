"""Predictive jobs: session conversion scoring and monthly revenue forecasting, with Spark ML.

Both train distributed Spark ML estimators on DataFrames built by the warehouse code; no
data is collected to the driver. Features use only what is known when a session starts.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstar import schemas
from shopstar.functions import dates
from shopstar.plans.analytics import url_path

# Categorical features fed to the model. Ad content, referrer host and hour of day were tried
# and dropped: their many sparse levels overfit without improving held-out ranking.
CATEGORICAL = ["utm_source", "utm_campaign", "device", "landing_path", "weekday"]


def session_features(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Start-of-session features: campaign source and name, normalised device, repeat flag,
    weekday and the first page's path. Missing values become their own category."""
    # The earliest view's URL per session; exact repeated rows cannot change a min_by, so no
    # de-duplication shuffle is needed first.
    first_url = F.min_by(F.col("pageview_url"), F.struct("created_at", "website_pageview_id"))
    entry = (
        pageviews.where(F.col("website_session_id").isNotNull())
        .groupBy("website_session_id")
        .agg(F.lower(url_path(first_url)).alias("landing_path"))
    )

    def cat(c):
        return F.coalesce(c, F.lit("(none)"))

    return sessions.join(entry, "website_session_id", "left").select(
        "website_session_id",
        "created_at",
        cat(F.col("utm_source")).alias("utm_source"),
        cat(F.col("utm_campaign")).alias("utm_campaign"),
        cat(F.lower(F.trim("device_type"))).alias("device"),
        cat(F.col("landing_path")).alias("landing_path"),
        F.date_format("created_at", "E").alias("weekday"),
        F.coalesce(F.col("is_repeat_session"), F.lit(0)).cast("double").alias("is_repeat"),
    )


def conversion_labels(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """1.0 for sessions that have an order, else 0.0."""
    converted = (
        orders.select("website_session_id").where(F.col("website_session_id").isNotNull()).distinct()
        .withColumn("label", F.lit(1.0))
    )
    return sessions.select("website_session_id").join(converted, "website_session_id", "left").select(
        "website_session_id", F.coalesce("label", F.lit(0.0)).alias("label")
    )


def conversion_pipeline(n_features: int = 4096) -> Pipeline:
    """Hashed features of a fixed number, so that no list of categories is gathered."""
    hasher = FeatureHasher(inputCols=[*CATEGORICAL, "is_repeat"], outputCol="features", numFeatures=n_features)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.02, elasticNetParam=0.0)
    return Pipeline(stages=[hasher, lr])


def train_conversion_model(features: DataFrame, labels: DataFrame, cutoff: str) -> PipelineModel:
    """Fit on sessions that started before ``cutoff`` ('yyyy-MM-dd HH:mm:ss')."""
    train = features.where(F.col("created_at") < dates.ts_literal(cutoff)).join(labels, "website_session_id")
    return conversion_pipeline().fit(train)


def score_sessions(model: PipelineModel, features: DataFrame, cutoff: str) -> DataFrame:
    """(website_session_id, p_convert) for every session from ``cutoff`` on."""
    later = features.where(F.col("created_at") >= dates.ts_literal(cutoff))
    scored = model.transform(later)
    return scored.select("website_session_id", vector_to_array("probability")[1].alias("p_convert"))


def session_conversion_model(
    sessions: DataFrame, orders: DataFrame, pageviews: DataFrame, cutoff: str = "2024-07-01 00:00:00"
) -> DataFrame:
    """Train on sessions before the cutoff, score every session from the cutoff on.

    Training only ever sees sessions before the cutoff; the scored sessions' labels are
    used by ``conversion_quality`` alone.
    """
    features = session_features(sessions, pageviews)
    model = train_conversion_model(features, conversion_labels(sessions, orders), cutoff)
    return score_sessions(model, features, cutoff)


def conversion_quality(scored: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: area under the ROC curve, mean score and observed conversion rate of the scored sessions."""
    labelled = scored.join(conversion_labels(sessions, orders), "website_session_id")
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_convert", labelCol="label").evaluate(labelled)
    return labelled.agg(
        F.lit(auc).alias("auc"),
        F.avg("p_convert").alias("mean_p_convert"),
        F.avg("label").alias("observed_rate"),
        F.count(F.lit(1)).alias("sessions"),
    )


# ------------------------------------------------------------------ revenue forecast


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per calendar month with a month index counted from the first month."""
    monthly = orders.where(F.col("created_at").isNotNull()).groupBy(
        F.trunc(F.to_date("created_at"), "month").alias("month_start")
    ).agg(F.sum("price_usd").cast(schemas.MONEY_SUM).alias("revenue"))
    # One row per month, so a window over the whole (already aggregated) series is small.
    first_month = F.min("month_start").over(Window.partitionBy())
    return monthly.select(
        "month_start",
        "revenue",
        F.months_between("month_start", first_month).cast("int").alias("t"),
        F.month("month_start").cast("string").alias("month_of_year"),
    )


def revenue_forecast(orders: DataFrame, horizon: int = 12) -> DataFrame:
    """Monthly revenue with a fitted trend-plus-season model and a forecast ``horizon`` months ahead.

    The model is a linear regression of revenue on the month index (trend) and the calendar
    month (season), fitted on the monthly series; the series has one row per month, so the
    fit is small whatever the order volume. Output: month ('yyyy-MM'), revenue (NULL for
    future months), forecast_revenue with an approximate 95% band (forecast_low,
    forecast_high) and is_forecast.
    """
    history = monthly_revenue(orders)
    bounds = history.agg(F.max("month_start").alias("last_month"), F.max("t").alias("last_t"))
    future = bounds.select(
        F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"), "last_month", "last_t"
    ).select(
        F.add_months("last_month", F.col("k")).alias("month_start"),
        F.lit(None).cast(schemas.MONEY_SUM).alias("revenue"),
        (F.col("last_t") + F.col("k")).cast("int").alias("t"),
        F.month(F.add_months("last_month", F.col("k"))).cast("string").alias("month_of_year"),
    )
    indexer = StringIndexer(inputCol="month_of_year", outputCol="moy_ix", handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=["moy_ix"], outputCols=["moy_vec"], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=["t_d", "moy_vec"], outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="y", regParam=0.1, elasticNetParam=0.0)
    train = history.withColumn("t_d", F.col("t").cast("double")).withColumn("y", F.col("revenue").cast("double"))
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)
    every = history.unionByName(future).withColumn("t_d", F.col("t").cast("double"))
    scored = model.transform(every)
    # Approximate 95% band from the spread of the fit's residuals on the history (one row per
    # month, so this aggregate is small).
    residual = F.when(F.col("revenue").isNotNull(), F.col("revenue").cast("double") - F.col("prediction"))
    sigma = F.stddev_samp(residual).over(Window.partitionBy())
    band = F.lit(1.96) * F.coalesce(F.col("sigma"), F.lit(0.0))
    return (
        scored.withColumn("sigma", sigma)
        .select(
            F.date_format("month_start", "yyyy-MM").alias("month"),
            "revenue",
            F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue"),
            F.greatest(F.col("prediction") - band, F.lit(0.0)).alias("forecast_low"),
            (F.col("prediction") + band).alias("forecast_high"),
            F.col("revenue").isNull().alias("is_forecast"),
        )
        .orderBy("month")
    )
