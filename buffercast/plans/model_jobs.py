"""Named model jobs: forest, per-series ARIMA, ensemble, and the report and stress entry points.

Training reads the stored feature table (built first when absent), so the many
passes a forest makes over its rows read Parquet instead of recomputing the
feature pipeline. Trained models are stored under the shared storage folder and
reused by the forecast, report and stress jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buffercast.functions.columns import BUCKET_MINUTES, add_minutes
from buffercast.operators import arima, arima_order, backtest, bands, ensemble, forecast, forest, monitoring, outlook, reconcile, report, stress
from buffercast.operators.features import MODEL_MEASURES, horizon_label, horizon_steps
from buffercast.plans import feature_jobs
from buffercast.plans.context import Inputs
from buffercast.session import store_dir
from buffercast.sources import datasets

SERIES = ("entity", "currency")
# Fixed report time, so a report is reproducible.
REPORT_TIME = datetime(2025, 3, 31, tzinfo=timezone.utc)


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_jobs.materialize_features(spark, data_dir)


def _feature_version(spark: SparkSession, data_dir: str) -> str:
    return feature_jobs.feature_version(spark, feature_jobs.feature_table_path(spark, data_dir))


def _models_dir(spark: SparkSession, data_dir: str) -> str:
    return store_dir(spark, data_dir, "models")


# Forest ---------------------------------------------------------------------------------

def encode_currency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return forest.encode_currency(Inputs(spark, data_dir).features)


def training_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    features = Inputs(spark, data_dir).features
    return forest.training_rows(features, forest.encode_currency(features))


def _labelled_buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys, buffer and label of the training rows: they come from the position feed alone."""
    return horizon_label(_buffers(spark, data_dir)).where(F.col(forest.LABEL).isNotNull())


def chronological_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _labelled_buffers(spark, data_dir)
    return forest.chronological_split(rows).select("timestamp", *SERIES, "split")


def feature_drift_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the model inputs: the last 48 hours against the training rows."""
    features = _features(spark, data_dir)
    split = forest.chronological_split(features.where(F.col(forest.LABEL).isNotNull()))
    since = add_minutes(features.agg(F.max("timestamp")).scalar(), -monitoring.DRIFT_HOURS * 60)
    return monitoring.feature_drift(split.where(F.col("split") == "train"),
                                    features.where(F.col("timestamp") > since), MODEL_MEASURES)


def holdout_r2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled R2 on the test rows with the current buffer as the prediction."""
    split = forest.chronological_split(_labelled_buffers(spark, data_dir))
    test = split.where(F.col("split") == "test")
    return forest.r2(test, prediction="liquidity_buffer_m")


def train_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row predictions of the forest fitted on the training rows.

    The fitted forest is kept with its currency codes in the stored ensemble, so
    scoring jobs reuse it instead of fitting again.
    """
    ens = trained_ensemble(spark, data_dir)
    codes = ens.codes
    split = forest.chronological_split(forest.training_rows(_features(spark, data_dir), codes))
    scored = forest.score(ens.forest, split.where(F.col("split") == "test"))
    return scored.select("timestamp", *SERIES, F.col(forest.LABEL).alias("actual_m"),
                         F.col("rf_prediction_m").alias("predicted_m"))


# Ensembles loaded in this application, by artifact folder, so jobs in one session
# do not read the same 200 trees again.
_LOADED: dict[tuple[str, str], ensemble.Ensemble] = {}


def _remember(spark: SparkSession, path: str, ens: ensemble.Ensemble) -> ensemble.Ensemble:
    _LOADED[(spark.sparkContext.applicationId, path)] = ens
    return ens


def save_ensemble(spark: SparkSession, ens: ensemble.Ensemble, path: str) -> ensemble.Ensemble:
    """Save the ensemble and return it as loaded back from its artifacts."""
    ensemble.save(ens, path)
    return _remember(spark, path, ensemble.load(spark, path))


def trained_ensemble(spark: SparkSession, data_dir: str) -> ensemble.Ensemble:
    """Stored models, trained first when absent or fitted on another state of the features."""
    path, features = _models_dir(spark, data_dir), _features(spark, data_dir)
    version = _feature_version(spark, data_dir)
    ens = _LOADED.get((spark.sparkContext.applicationId, path))
    if ensemble.artifacts_exist(spark, path):
        ens = ens or _remember(spark, path, ensemble.load(spark, path))
        if ens.trained_on == version:
            return ens
    return save_ensemble(spark, ensemble.train_ensemble(spark, features, trained_on=version)[0], path)


def feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return trained_ensemble(spark, data_dir).importances


def score_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ens = trained_ensemble(spark, data_dir)
    scored = forest.score_features(ens.forest, _features(spark, data_dir), ens.codes)
    return scored.select("timestamp", *SERIES, "rf_prediction_m")


# Per-series ARIMA ---------------------------------------------------------------------------

def _buffers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).buffers


def series_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit every eligible series and store one parameter row per series."""
    path = store_dir(spark, data_dir, "series_params.parquet")
    params = arima.fit_arima(arima.eligible_points(_buffers(spark, data_dir)))
    datasets.write_table(params, path)
    return spark.read.parquet(path)


def fit_arima_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return series_params(spark, data_dir).select(*arima.PARAM_COLUMNS)


def forecast_path_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arima.forecast_path(series_params(spark, data_dir))


def forecast_at_horizon_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arima.forecast_at_horizon(series_params(spark, data_dir))


def fit_ar_differenced_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arima.fit_ar_differenced(_buffers(spark, data_dir))


def forecast_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arima.backtest(_buffers(spark, data_dir))


def forecast_error_by_step_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return arima.error_by_step(_buffers(spark, data_dir))


def select_arima_order_job(spark: SparkSession, data_dir: str,
                           orders: tuple[tuple[int, int], ...] = arima_order.ORDERS) -> DataFrame:
    """AIC of every candidate order per series; all models are stored, with the selected one marked."""
    path = store_dir(spark, data_dir, "arima_candidates.parquet")
    datasets.write_table(arima_order.candidate_models(arima.eligible_points(_buffers(spark, data_dir)), orders), path)
    return spark.read.parquet(path).select(*SERIES, "p", "q", "n_points", "aic", "selected")


def forecast_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bands around each monitored series' forecast; how well such bands held in the backtest is stored."""
    datasets.write_table(bands.band_coverage(_buffers(spark, data_dir)), store_dir(spark, data_dir, "band_coverage.parquet"))
    return bands.forecast_bands(series_params(spark, data_dir), Inputs(spark, data_dir).thresholds)


def reconciled_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities' forecasts and their currency's, made to add up; the group's model is fitted like theirs."""
    buffers = _buffers(spark, data_dir)
    path = store_dir(spark, data_dir, "series_past_error.parquet")
    datasets.write_table(reconcile.with_past_error(forecast_at_horizon_job(spark, data_dir), buffers), path)
    parts = spark.read.parquet(path)
    group = reconcile.group_buffers(buffers.join(parts.select(*SERIES), list(SERIES), "left_semi")).persist()
    forecasts = arima.forecast_at_horizon(arima.fit_arima(arima.eligible_points(group)))
    return reconcile.reconcile(parts, reconcile.with_past_error(forecasts, group))


def liquidity_outlook_job(spark: SparkSession, data_dir: str, horizons: tuple[int, ...] = outlook.HORIZONS,
                          bucket_minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Forecasts `horizons` hours ahead; forests are stored per state of the feature table."""
    features = _features(spark, data_dir)
    codes = forest.encode_currency(features)
    folder = store_dir(spark, data_dir, f"outlook/{_feature_version(spark, data_dir)}")
    steps = [horizon_steps(hours, bucket_minutes) for hours in horizons]
    # One forest's jobs leave cores idle between their stages, so the horizons train side by side.
    with ThreadPoolExecutor(len(steps)) as pool:
        trained = pool.map(lambda n: outlook.stored_forest(spark, features, codes, n, f"{folder}/steps-{n}"), steps)
        forests = dict(zip(steps, trained))
    return outlook.liquidity_outlook(forecast.latest_per_series(features), codes, forests,
                                     series_params(spark, data_dir), Inputs(spark, data_dir).thresholds, bucket_minutes)


# Replays of the forecast --------------------------------------------------------------------------

def _replay_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the replayed forecasts for the present state of the feature table."""
    return store_dir(spark, data_dir, "walk_forward", _feature_version(spark, data_dir), "forecasts.parquet")


def walk_forward_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecasts made at past moments with models of that time, and what happened; stored."""
    features = _features(spark, data_dir)
    path = _replay_path(spark, data_dir)
    datasets.write_table(backtest.walk_forward(spark, features, Inputs(spark, data_dir).thresholds), path)
    return spark.read.parquet(path)


def calibrate_blend_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of each forest weight over the replayed forecasts; an ensemble with the best one is trained and saved.

    Replayed forecasts of the same feature table are used again. The calibrated ensemble has a folder
    of its own, so the default one stays as it is.
    """
    features, path = _features(spark, data_dir), _replay_path(spark, data_dir)
    stored = "_SUCCESS" in datasets.list_dir(spark, path)
    forecasts = spark.read.parquet(path) if stored else walk_forward_backtest_job(spark, data_dir)
    errors_path = store_dir(spark, data_dir, "blend_errors.parquet")
    datasets.write_table(backtest.blend_errors(forecasts, Inputs(spark, data_dir).thresholds), errors_path)
    errors = spark.read.parquet(errors_path)
    share = errors.where("chosen").first()["rf_weight_pct"] / 100
    ens, _ = ensemble.train_ensemble(spark, features, rf_weight=share, ts_weight=1 - share,
                                     trained_on=_feature_version(spark, data_dir))
    ensemble.save(ens, store_dir(spark, data_dir, "calibrated_models"))
    return errors


# Ensemble and entry points --------------------------------------------------------------------

def train_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models on one feature table; report weights and training counts."""
    features = _features(spark, data_dir)
    ens, _ = ensemble.train_ensemble(spark, features, trained_on=_feature_version(spark, data_dir))
    save_ensemble(spark, ens, _models_dir(spark, data_dir))
    points = forecast.eligible_series(features.select("timestamp", *SERIES,
                                                      "liquidity_buffer_m"))
    counts = points.agg(F.count(F.when(~F.col("eligible"), F.lit(1))).alias("skipped"))
    fitted = ens.series_params.agg(
        F.count(F.when(F.col("status") == "ok", F.lit(1))).alias("fitted"))
    return counts.select(
        F.lit(ens.rf_weight).alias("rf_weight"), F.lit(ens.ts_weight).alias("ts_weight"),
        F.lit(ens.n_train_rows).cast("bigint").alias("n_forest_train_rows"),
        fitted.select("fitted").scalar().cast("bigint").alias("n_series_fitted"),
        F.col("skipped").cast("bigint").alias("n_series_skipped"),
        F.lit(ens.test_r2).cast("double").alias("test_r2"))


def train_liquidity_models(spark: SparkSession, feature_path: str,
                           artifacts_path: str) -> DataFrame:
    """Train the ensemble from a stored feature table and save it with its metrics.

    Fails clearly when no feature table is stored at `feature_path`.
    """
    if not feature_jobs.feature_table_exists(spark, feature_path):
        raise FileNotFoundError(
            f"no stored feature table at {feature_path}; build the feature table first")
    features = feature_jobs.read_feature_table(spark, feature_path)
    ens, _ = ensemble.train_ensemble(spark, features, trained_on=feature_jobs.feature_version(spark, feature_path))
    save_ensemble(spark, ens, artifacts_path)
    series_rows = (ens.series_params.where(F.col("status") == "ok")
                   .select(F.lit("arima").alias("component"), *SERIES, "n_points",
                           F.lit("aic").alias("metric"), F.col("aic").alias("value")))
    forest_row = spark.range(1).select(
        F.lit("forest").alias("component"), F.lit(None).cast("string").alias("entity"),
        F.lit(None).cast("string").alias("currency"),
        F.lit(ens.n_train_rows).cast("bigint").alias("n_points"),
        F.lit("test_r2").alias("metric"), F.lit(ens.test_r2).cast("double").alias("value"))
    return forest_row.unionByName(series_rows)


def train_liquidity_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stored feature table when absent, then train and save the models."""
    feature_jobs.materialize_features(spark, data_dir)
    return train_liquidity_models(spark, feature_jobs.feature_table_path(spark, data_dir),
                                  _models_dir(spark, data_dir))


def save_load_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the ensemble, save it, and compare forecasts of the latest rows before and after."""
    features = _features(spark, data_dir)
    ens, _ = ensemble.train_ensemble(spark, features)
    return compare_after_saving(spark, ens, forecast.latest_per_series(features),
                                store_dir(spark, data_dir, "models_round_trip"))


def compare_after_saving(spark: SparkSession, ens: ensemble.Ensemble, latest: DataFrame,
                         path: str) -> DataFrame:
    """Forecasts by the models in memory, and by the same models saved under `path` and loaded."""
    def predictions(e: ensemble.Ensemble, tag: str) -> DataFrame:
        rf = e.score_latest(latest).select(*SERIES, F.col("rf_prediction_m").alias(f"rf_{tag}"))
        ts = e.series_forecast().select(*SERIES, F.col("ts_prediction_m").alias(f"ts_{tag}"))
        return rf.join(ts, list(SERIES), "left")

    datasets.write_table(predictions(ens, "before"), f"{path}/before.parquet")
    ensemble.save(ens, path)
    both = spark.read.parquet(f"{path}/before.parquet").join(
        predictions(ensemble.load(spark, path), "after"), list(SERIES))
    same = (F.col("rf_before").eqNullSafe(F.col("rf_after"))
            & F.col("ts_before").eqNullSafe(F.col("ts_after")))
    return both.select(*SERIES, "rf_before", "rf_after", "ts_before", "ts_after",
                       same.alias("same"))


def liquidity_forecast_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    ens = trained_ensemble(spark, data_dir)
    return ens.forecast(_features(spark, data_dir), inputs.thresholds)


def liquidity_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entry point: stored or trained models, forecast, at-risk list and actions."""
    ens = trained_ensemble(spark, data_dir)
    fc_table = ens.forecast(_features(spark, data_dir), Inputs(spark, data_dir).thresholds)
    path = store_dir(spark, data_dir, "reports", "liquidity_forecast.parquet")
    datasets.write_table(fc_table, path)
    return report.liquidity_report(spark.read.parquet(path), REPORT_TIME)


def run_stress_tests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stress entry point: every scenario scored with the trained models, stored."""
    inputs = Inputs(spark, data_dir)
    ens = trained_ensemble(spark, data_dir)
    features = _features(spark, data_dir)
    impacts = stress.stress_all_scenarios(
        features, inputs.scenarios, inputs.thresholds, ens.series_forecast(),
        scorer=ens.score_latest, rf_weight=ens.rf_weight, ts_weight=ens.ts_weight)
    path = store_dir(spark, data_dir, "stress_impacts.parquet")
    datasets.write_table(impacts, path, partition_by=["scenario"])
    return spark.read.parquet(path).select(
        "scenario", *SERIES, "liquidity_drop_m", "alert_level_baseline", "new_alert")
