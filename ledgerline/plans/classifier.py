"""Predicting a call's disposition code from its type.

The model is a smoothed frequency table learned with Spark aggregations: for each exact
type text it scores every disposition seen with that type by its count plus a prior
pseudo-count spread by the disposition's overall share, and predicts the best score
(ties: smallest code). Types never seen in training, and null types, get the overall
most common disposition. Other call fields were tried as refinements (address type,
agency, city) and lowered held-out accuracy, so the table is keyed by type alone.

The call feed is parsed once: the labelled examples are landed under the checkpoint folder
and both the training table and the test set read them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.counts import first_by_key
from ledgerline.plans.incidents import calls
from ledgerline.sinks.tables import materialize

# Calls before this instant train the model; later calls are predicted.
TEST_START = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)
# Weight of the overall disposition shares, in pseudo-calls per type.
PRIOR_WEIGHT = 1.0


def labelled_examples(calls_df: DataFrame) -> DataFrame:
    """One example per call id with a call time and a disposition: its earliest message."""
    usable = calls_df.filter(F.col("crime_id").isNotNull() & F.col("call_date_time").isNotNull()
                             & F.col("disposition").isNotNull())
    return first_by_key(usable, ["crime_id"], ["msg_id"],
                        ["call_date_time", "original_crime_type_name", "disposition"])


def fit(train: DataFrame, prior_weight: float = PRIOR_WEIGHT) -> tuple[DataFrame, DataFrame]:
    """Learn the per-type table (type, predicted) and the fallback (one row, predicted)."""
    overall = train.groupBy("disposition").agg(F.count(F.lit(1)).alias("n_all"))
    total = overall.agg(F.sum("n_all")).first()[0] or 1
    shares = overall.select("disposition", (F.col("n_all") / F.lit(total)).alias("share"), "n_all")
    fallback = (shares.orderBy(F.col("n_all").desc(), F.col("disposition")).limit(1)
                      .select(F.col("disposition").alias("predicted")))
    pairs = (train.filter(F.col("original_crime_type_name").isNotNull())
                  .groupBy("original_crime_type_name", "disposition").agg(F.count(F.lit(1)).alias("n")))
    scored = pairs.join(shares, "disposition").withColumn(
        "score", F.col("n") + F.lit(prior_weight) * F.col("share"))
    best = Window.partitionBy("original_crime_type_name").orderBy(F.col("score").desc(), F.col("disposition"))
    table = (scored.withColumn("_rank", F.row_number().over(best)).filter(F.col("_rank") == 1)
                   .select("original_crime_type_name", F.col("disposition").alias("predicted")))
    return table, fallback


def predict(examples: DataFrame, table: DataFrame, fallback: DataFrame) -> DataFrame:
    default = fallback.first()
    default_value = default["predicted"] if default else None
    joined = examples.join(table, "original_crime_type_name", "left")
    return joined.select("crime_id", F.coalesce("predicted", F.lit(default_value)).alias("predicted"))


def disposition_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Predicted disposition of every call from the test period, learned from earlier calls."""
    fields = ["crime_id", "call_date_time", "original_crime_type_name", "disposition"]
    examples = materialize(labelled_examples(calls(spark, base, fields)), "classifier_examples")
    train = examples.filter(F.col("call_date_time") < F.lit(TEST_START))
    test = examples.filter(F.col("call_date_time") >= F.lit(TEST_START))
    table, fallback = fit(train)
    return predict(test, table, fallback)
