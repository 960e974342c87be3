"""The 48-hour buffer forest: inputs, currency codes, chronological split, fit, score.

One regression forest is fitted across all series; its trees grow on the executors,
and the training rows never pass through the driver. The holdout is chronological,
not random: the last fifth of the labelled rows in (timestamp, entity, currency)
order is the test set.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from buffercast.functions.broadcast import checked_broadcast
from buffercast.operators import trees
from buffercast.operators.features import MODEL_MEASURES

SERIES = ("entity", "currency")
LABEL = "target_liquidity_48h_m"
MODEL_INPUTS = (*MODEL_MEASURES, "currency_code")

NUM_TREES = 200
MAX_DEPTH = 12
SEED = 42
TEST_FRACTION = 0.2
MAX_BINS = 32
# Training rows per fitting task: few while that makes more tasks, then as many as a task holds at ease.
ROWS_PER_FIT_TASK = 5_000
FIT_TASKS = 24
MOST_ROWS_PER_FIT_TASK = 500_000


def encode_currency(features: DataFrame) -> DataFrame:
    """Zero-based code per currency in ascending code-point order.

    The window runs over the distinct currencies only, a table of at most a few
    hundred rows.
    """
    distinct = features.select(F.upper(F.trim("currency")).alias("currency")).distinct()
    return distinct.select(
        "currency",
        (F.row_number().over(Window.orderBy("currency")) - 1).cast("int").alias("currency_code"))


def with_currency_code(rows: DataFrame, codes: DataFrame) -> DataFrame:
    """Attach the currency code; a currency without a code stops the job with an error."""
    coded = rows.join(checked_broadcast(codes), "currency", "left")
    return coded.withColumn("currency_code", F.when(
        F.col("currency_code").isNull(),
        F.raise_error(F.concat(F.lit("currency has no code: "), F.col("currency"))))
        .otherwise(F.col("currency_code")).cast("int"))


def training_rows(features: DataFrame, codes: DataFrame) -> DataFrame:
    """Labelled rows with the 13 measures, the currency code and the label."""
    labelled = features.where(F.col(LABEL).isNotNull())
    return with_currency_code(labelled, codes).select(
        "timestamp", *SERIES, *MODEL_MEASURES, "currency_code", LABEL)


def chronological_split(rows: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Tag each row 'train' or 'test'; the last ceil(fraction * n) rows are 'test'.

    Rows are ordered by (timestamp, entity, currency), which no two rows share.
    Counts per timestamp (a table with one row per bucket) tell in which bucket,
    and at which place in it, the first test row lies. Only that bucket's series
    are put in order; every row is then compared with the key found there.
    """
    in_time = Window.orderBy("timestamp")
    n = F.sum("k").over(in_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    buckets = (rows.groupBy("timestamp").agg(F.count(F.lit(1)).alias("k"))
               .select("timestamp", "k", F.sum("k").over(in_time).alias("through"),
                       (n - F.ceil(F.lit(test_fraction) * n)).alias("n_train")))
    place = F.col("n_train") - F.col("through") + F.col("k")
    cut = (buckets.where((place >= 0) & (place < F.col("k")))
           .select(F.struct("timestamp", place.cast("int").alias("place"))).scalar())
    at_cut = F.col("timestamp") == cut["timestamp"]
    first_test = (rows.where(at_cut)
                  .agg(F.sort_array(F.collect_list(F.struct(*SERIES))).alias("series"))
                  .select(F.get("series", cut["place"])).scalar())
    is_test = (F.col("timestamp") > cut["timestamp"]) | (at_cut & (F.struct(*SERIES) >= first_test))
    return rows.withColumn("split", F.when(is_test, "test").otherwise("train"))


def train_forest(train_rows: DataFrame, num_trees: int = NUM_TREES,
                 max_depth: int = MAX_DEPTH, seed: int = SEED,
                 partitions: int | None = None) -> trees.Forest:
    """Fit the forest on rows dealt by key over `partitions` (by default their number follows from the rows).

    Bootstrap samples are drawn per partition, so the partitions are part of the model:
    rows go to them by hash and in a fixed order. The same rows, seed and number of
    partitions give the same forest on any number of cores.
    """
    if partitions is None:
        n = train_rows.count()
        partitions = max(1, min(math.ceil(n / ROWS_PER_FIT_TASK), max(FIT_TASKS, math.ceil(n / MOST_ROWS_PER_FIT_TASK))))
    keys = ["entity", "currency", "timestamp"]
    dealt = train_rows.repartition(partitions, *keys).sortWithinPartitions(*keys)
    return trees.grow_forest(dealt.select(*MODEL_INPUTS, LABEL), num_trees, max_depth, MAX_BINS, seed)


def score(model: trees.Forest, rows: DataFrame) -> DataFrame:
    """Rows with `currency_code` plus `rf_prediction_m`."""
    return trees.predictions(model, rows, MODEL_INPUTS, "rf_prediction_m")


def score_features(model: trees.Forest, features: DataFrame, codes: DataFrame) -> DataFrame:
    """Forest prediction for feature rows, labelled or not."""
    return score(model, with_currency_code(features, codes))


def feature_importance(spark: SparkSession, model: trees.Forest) -> DataFrame:
    """Normalised impurity importance of the 14 inputs, rank 1 the largest."""
    mean = model.importances.mean(axis=0)
    values = (mean / (mean.sum() or 1.0)).tolist()
    rows = [(name, float(v)) for name, v in zip(MODEL_INPUTS, values, strict=True)]
    table = spark.createDataFrame(rows, T.StructType([
        T.StructField("feature", T.StringType()), T.StructField("importance", T.DoubleType())]))
    return table.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("importance"), "feature")).cast("int"))


def r2(scored: DataFrame, label: str = LABEL, prediction: str = "rf_prediction_m") -> DataFrame:
    """One row: test rows and pooled R2 = 1 - SSE/SST; null when SST is 0."""
    sse = F.sum((F.col(label) - F.col(prediction)) ** 2)
    sst = F.var_pop(label) * F.count(F.lit(1))
    return scored.agg(F.count(F.lit(1)).alias("n_test"),
                      F.when(sst > 0, 1 - sse / sst).alias("r2"))
