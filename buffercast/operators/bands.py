"""How sure a series forecast is: error bands and the chance of falling below the minimum.

A shock moves all later levels of its series by a response that the model's coefficients fix. The
error of a forecast is the sum of the shocks still to come, each times its response, so its variance
is their variance times a running sum of squared responses.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from buffercast.operators import arima
from buffercast.operators.forecast import with_thresholds

SERIES = ("entity", "currency")
# Deviations either side of the forecast that hold 90% of a normal distribution.
BAND_DEVIATIONS = 1.645


@F.pandas_udf(DoubleType())
def normal_below(deviations: pd.Series) -> pd.Series:
    """Chance that a standard normal value is below the given one."""
    return deviations.map(lambda d: 0.5 * math.erfc(-d / math.sqrt(2)), na_action="ignore")


def shock_deviations(steps: int) -> Column:
    """Standard deviation of the forecast error at steps 1 to `steps`, from a row's `responses` and sigma2."""
    sums = F.aggregate(
        F.slice("responses", 1, steps),
        F.struct(F.lit(0.0).alias("sum"), F.array().cast("array<double>").alias("all")),
        lambda acc, r: F.struct((acc["sum"] + r * r).alias("sum"), F.array_append(acc["all"], acc["sum"] + r * r).alias("all")),
        lambda acc: acc["all"])
    return F.transform(sums, lambda total: F.sqrt(total * F.col("sigma2")))


def forecast_with_deviation(params: DataFrame, steps: int = arima.HORIZON_STEPS) -> DataFrame:
    """One row per series with an 'ok' fit and step: forecast_m, and std_m, the deviation of its error."""
    ok = params.where("status = 'ok'")
    ok = ok.withColumn("path", arima.forecast_array(ok, steps))
    # The forecast of a series at rest that one shock has just lifted by 1 is the response to a shock.
    lifted = ok.withColumns({"last_level": F.lit(1.0), "diff_1": F.lit(1.0), "diff_2": F.lit(0.0),
                             "resid_1": F.lit(1.0), "resid_2": F.lit(0.0)})
    lifted = lifted.withColumn("responses", F.array_prepend(arima.forecast_array(lifted, steps), F.lit(1.0)))
    zipped = F.arrays_zip(F.col("path").alias("forecast_m"), shock_deviations(steps).alias("std_m"))
    return (lifted.select(*SERIES, F.posexplode(zipped).alias("i", "at"))
            .select(*SERIES, (F.col("i") + 1).alias("step"), F.col("at")["forecast_m"].alias("forecast_m"),
                    F.col("at")["std_m"].alias("std_m")))


def with_band(forecasts: DataFrame) -> DataFrame:
    reach = F.col("std_m") * BAND_DEVIATIONS
    return forecasts.withColumns({"low_m": F.col("forecast_m") - reach, "high_m": F.col("forecast_m") + reach})


def forecast_bands(params: DataFrame, thresholds: DataFrame, steps: int = arima.HORIZON_STEPS) -> DataFrame:
    """Forecast, 90% band and chance of a shortfall per monitored series and step.

    Shocks count as independent and normal, the coefficients as certain.
    """
    rows = with_thresholds(with_band(forecast_with_deviation(params, steps)), thresholds)
    below = (F.col("min_liquid_assets_m") - F.col("forecast_m")) / F.col("std_m")
    return rows.select(*SERIES, "step", "forecast_m", "std_m", "low_m", "high_m",
                       F.col("min_liquid_assets_m").alias("min_required_m"),
                       normal_below(below).alias("shortfall_probability"))


def band_coverage(buffers: DataFrame, holdout: int = arima.HORIZON_STEPS, min_points: int = arima.MIN_POINTS) -> DataFrame:
    """One row per step: how many held-out values there are, and the share of them that lie inside the band.

    Every series is refitted without its last `holdout` points, as in the backtest.
    """
    train, test = arima.hold_out(buffers, holdout, min_points)
    banded = with_band(forecast_with_deviation(arima.fit_arima(train), holdout))
    inside = F.col("actual_m").between(F.col("low_m"), F.col("high_m"))
    return (test.join(banded, [*SERIES, "step"]).groupBy("step")
            .agg(F.count(F.lit(1)).alias("n_values"), F.avg(inside.cast("double")).alias("share_inside")))
