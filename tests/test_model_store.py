"""Forests don't depend on the cores, saved models forecast alike, and old models are replaced."""

from pyspark.sql import functions as F

from buffercast.operators import ensemble, forecast, forest
from buffercast.plans import feature_jobs, model_jobs
from buffercast.plans.context import Inputs


def test_same_partitions_give_the_same_forest(spark, small_dir):
    features = Inputs(spark, small_dir).features.limit(3000).persist()
    rows = forest.training_rows(features, forest.encode_currency(features)).persist()
    scored = [forest.score(forest.train_forest(given, num_trees=3, max_depth=4, partitions=3), rows)
              .agg(F.sum("rf_prediction_m"), F.max("rf_prediction_m")).first()
              for given in (rows.coalesce(1), rows.repartition(7))]
    assert abs(scored[0][0] - scored[1][0]) < 1e-6 * abs(scored[0][0])
    assert abs(scored[0][1] - scored[1][1]) < 1e-6 * abs(scored[0][1])


def test_models_in_memory_forecast_like_the_saved_ones(spark, small_dir, tmp_path):
    features = Inputs(spark, small_dir).features.persist()
    ens, _ = ensemble.train_ensemble(spark, features, num_trees=3, max_depth=4, rf_weight=0.6,
                                     ts_weight=0.4, trained_on="first")
    rows = model_jobs.compare_after_saving(spark, ens, forecast.latest_per_series(features),
                                           str(tmp_path / "models")).collect()
    assert rows and all(r.same for r in rows)
    back = ensemble.load(spark, str(tmp_path / "models"))
    assert (back.rf_weight, back.ts_weight) == (0.6, 0.4)
    assert back.trained_on == "first"


def test_feature_version_follows_the_content(spark, small_dir, odd_dir, tmp_path):
    def build(data_dir):
        path = feature_jobs.store_feature_tables(spark, Inputs(spark, data_dir), str(tmp_path))
        return feature_jobs.feature_version(spark, path)

    first = build(small_dir)
    assert build(small_dir) == first
    assert build(odd_dir) != first


def test_models_are_trained_again_only_for_other_features(spark, small_dir, tmp_path, monkeypatch):
    version, trained = ["a"], []

    def train(spark, features, trained_on):
        trained.append(trained_on)
        return real_train(spark, features.limit(2000), num_trees=2, max_depth=2, trained_on=trained_on)

    real_train = ensemble.train_ensemble
    monkeypatch.setattr(ensemble, "train_ensemble", train)
    monkeypatch.setattr(model_jobs, "_models_dir", lambda *_: str(tmp_path))
    monkeypatch.setattr(model_jobs, "_feature_version", lambda *_: version[0])
    for state in ("a", "a", "b", "b"):
        version[0] = state
        assert model_jobs.trained_ensemble(spark, small_dir).trained_on == state
    assert trained == ["a", "b"]
