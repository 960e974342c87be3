"""The forecasting ensemble: forest plus per-series ARIMA, blended with fixed weights.

Weights are not normalised and are saved with the models; a caller may override
them on load. Artifacts are Parquet tables under one folder: the forest's trees,
the currency codes, importances, series parameters and metadata.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buffercast.operators import arima, forecast, forest, trees
from buffercast.sources import datasets

SERIES = ("entity", "currency")


@dataclass
class Ensemble:
    forest: trees.Forest
    codes: DataFrame
    importances: DataFrame
    series_params: DataFrame
    rf_weight: float = forecast.RF_WEIGHT
    ts_weight: float = forecast.TS_WEIGHT
    test_r2: float | None = None
    n_train_rows: int | None = None
    trained_on: str | None = None

    def score_latest(self, rows: DataFrame) -> DataFrame:
        """Forest prediction for feature rows (any extra key columns kept)."""
        return forest.score_features(self.forest, rows, self.codes)

    def series_forecast(self, steps: int = arima.HORIZON_STEPS) -> DataFrame:
        """ARIMA forecast at the horizon for every fitted series."""
        return arima.forecast_at_horizon(self.series_params, steps)

    def forecast(self, features: DataFrame, thresholds: DataFrame) -> DataFrame:
        """The forecast table: forest on each series' newest row, blended with ARIMA."""
        latest = forecast.latest_per_series(features)
        rf = self.score_latest(latest).select(*SERIES, "rf_prediction_m")
        return forecast.forecast_table(rf, self.series_forecast(), thresholds,
                                       self.rf_weight, self.ts_weight)


def train_ensemble(spark: SparkSession, features: DataFrame,
                   num_trees: int = forest.NUM_TREES, max_depth: int = forest.MAX_DEPTH,
                   seed: int = forest.SEED, rf_weight: float = forecast.RF_WEIGHT,
                   ts_weight: float = forecast.TS_WEIGHT,
                   trained_on: str | None = None) -> tuple[Ensemble, DataFrame]:
    """Fit the forest on the chronological training rows and ARIMA on every series.

    Returns the ensemble and the scored test rows. `features` should be a stored
    table (or persisted), since training reads it several times. `trained_on` names
    the state of the table and is kept with the models.
    """
    codes = forest.encode_currency(features)
    rows = forest.training_rows(features, codes)
    split = forest.chronological_split(rows).persist()
    train = split.where(F.col("split") == "train")
    n_train = train.count()
    model = forest.train_forest(train, num_trees, max_depth, seed)
    scored = forest.score(model, split.where(F.col("split") == "test"))
    metrics = forest.r2(scored).first()
    buffers = features.select("timestamp", *SERIES, "liquidity_buffer_m")
    params = arima.fit_arima(arima.eligible_points(buffers)).persist()
    ens = Ensemble(model, codes, forest.feature_importance(spark, model), params,
                   rf_weight, ts_weight, metrics["r2"], n_train, trained_on)
    split.unpersist()
    return ens, scored


def save(ens: Ensemble, path: str) -> None:
    """Write every artifact under `path`, replacing earlier ones."""
    ens.forest.save(ens.codes.sparkSession, f"{path}/trees.parquet")
    datasets.write_table(ens.codes, f"{path}/currency_codes.parquet")
    datasets.write_table(ens.importances, f"{path}/feature_importance.parquet")
    datasets.write_table(ens.series_params.withColumn("order", F.lit("2,1,2")),
                         f"{path}/series_params.parquet")
    meta = ens.codes.sparkSession.createDataFrame(
        [(ens.rf_weight, ens.ts_weight, ens.test_r2, ens.n_train_rows, ens.trained_on)],
        "rf_weight double, ts_weight double, test_r2 double, n_train_rows bigint, trained_on string")
    datasets.write_table(meta.coalesce(1), f"{path}/meta.parquet")


def load(spark: SparkSession, path: str, rf_weight: float | None = None,
         ts_weight: float | None = None) -> Ensemble:
    """Restore an ensemble; weights come from the artifacts unless overridden."""
    meta = spark.read.parquet(f"{path}/meta.parquet").first()
    params = spark.read.parquet(f"{path}/series_params.parquet").drop("order")
    return Ensemble(
        trees.load(spark, f"{path}/trees.parquet"),
        spark.read.parquet(f"{path}/currency_codes.parquet"),
        spark.read.parquet(f"{path}/feature_importance.parquet"),
        params,
        meta["rf_weight"] if rf_weight is None else rf_weight,
        meta["ts_weight"] if ts_weight is None else ts_weight,
        meta["test_r2"], meta["n_train_rows"], meta["trained_on"])


def artifacts_exist(spark: SparkSession, path: str) -> bool:
    return "_SUCCESS" in datasets.list_dir(spark, f"{path}/meta.parquet")
