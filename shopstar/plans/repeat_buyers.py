"""Which buyers will order again in the next half-year, learnt from what earlier buyers went on to do.

A buyer is described at a date by what happened before it: orders, visits, spending, and how long ago.
The model learns from several earlier half-years whose outcomes are known, then scores the buyers of today.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

AS_OF, MONTHS, PERIODS = "2024-07-01", 6, 4
FEATURES = ["orders", "visits", "spent", "order_age", "first_order_age", "visit_age", "recent_visits"]


def _day(as_of: str, months: int = 0) -> Column:
    return F.add_months(F.to_date(F.lit(as_of)), months).cast("timestamp_ntz")


def buyer_features(orders: DataFrame, sessions: DataFrame, as_of: Column) -> DataFrame:
    """One row per user with an order before ``as_of``: counts, sums and ages in days, all on a log scale."""

    def before(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("user_id").isNotNull() & (F.col("created_at") < as_of))

    def age(at: Column) -> Column:
        return F.datediff(as_of, at)

    bought = before(orders).groupBy("user_id").agg(
        F.count("*").alias("orders"),
        F.sum("price_usd").alias("spent"),
        age(F.max("created_at")).alias("order_age"),
        age(F.min("created_at")).alias("first_order_age"),
    )
    visited = before(sessions).groupBy("user_id").agg(
        F.count("*").alias("visits"),
        age(F.max("created_at")).alias("visit_age"),
        F.count_if(age(F.col("created_at")) <= 180).alias("recent_visits"),
    )
    # A buyer without a recorded visit was last seen with their last order.
    known = bought.join(visited, "user_id", "left").withColumn("visit_age", F.coalesce("visit_age", "order_age"))
    return known.select("user_id", *[F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0))).alias(c) for c in FEATURES])


def ordered_again(buyers: DataFrame, orders: DataFrame, start: Column, end: Column) -> DataFrame:
    """``buyers`` with label 1.0 where the user has an order from ``start`` to before ``end``, else 0.0."""
    later = orders.where((F.col("created_at") >= start) & (F.col("created_at") < end)).select("user_id").distinct()
    return buyers.join(later.withColumn("label", F.lit(1.0)), "user_id", "left").fillna(0.0, ["label"])


def predict_repeat_buyers(orders: DataFrame, sessions: DataFrame, as_of: str = AS_OF, months: int = MONTHS, periods: int = PERIODS) -> DataFrame:
    """(user_id, p_repeat) of every user with an order before ``as_of``.

    p_repeat is the chance of another order in the ``months`` from then on. The model sees only rows created
    before ``as_of``: the buyers at the start of each of the last ``periods`` such spans, and who of them ordered
    in it. Where nobody did, or everybody, that share is the answer for all.
    """
    past = [rows.where(F.col("created_at") < _day(as_of)) for rows in (orders, sessions)]
    spans = [(_day(as_of, -months * n), _day(as_of, -months * (n - 1))) for n in range(1, periods + 1)]
    train = reduce(DataFrame.unionByName, [ordered_again(buyer_features(*past, start), past[0], start, end) for start, end in spans]).persist()
    today = buyer_features(*past, _day(as_of))
    share = train.agg(F.avg("label")).first()[0] or 0.0
    if share in (0.0, 1.0):
        scored = today.select("user_id", F.lit(share).alias("p_repeat"))
    else:
        model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), LogisticRegression(regParam=0.001)]).fit(train)
        scored = model.transform(today).select("user_id", vector_to_array("probability")[1].alias("p_repeat"))
    train.unpersist()
    return scored


def repeat_quality(scored: DataFrame, orders: DataFrame, as_of: str = AS_OF, months: int = MONTHS) -> DataFrame:
    """One row: area under the ROC curve, mean p_repeat, and the share of the scored buyers that ordered again."""
    labelled = ordered_again(scored, orders, _day(as_of), _day(as_of, months))
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_repeat", labelCol="label").evaluate(labelled)
    return labelled.agg(
        F.lit(auc).alias("auc"), F.avg("p_repeat").alias("mean_p_repeat"), F.avg("label").alias("observed_share"), F.count("*").alias("buyers")
    )
