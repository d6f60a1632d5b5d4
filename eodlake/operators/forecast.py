"""Return forecasts from ranked features, refitted each month on what was known before it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eodlake.operators.features import return_n

INPUTS = ["ret_5d", "ret_20d", "ret_60d", "vol_20d", "adv_20d"]
HORIZON = 20


def ranked_features(features: DataFrame) -> DataFrame:
    """Each feature as its place among the date's members, from -0.5 to 0.5; equal values share their mean place."""
    known = features.dropna(subset=INPUTS)
    size = F.count(F.lit(1)).over(Window.partitionBy("snapshot_date"))
    places = []
    for name in INPUTS:
        value = F.round(name, 10)
        first = F.rank().over(Window.partitionBy("snapshot_date").orderBy(value))
        ties = F.count(F.lit(1)).over(Window.partitionBy("snapshot_date", value))
        places.append(((first + (ties - 1) / 2 - 0.5) / size - 0.5).alias(name))
    return known.select("snapshot_date", "instrument_id", *places)


def outcomes(series: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """The return over an instrument's next rows, and the date on which it is known."""
    by_date = Window.partitionBy("instrument_id").orderBy("trade_date")
    returns = series.select("instrument_id", "trade_date", return_n(horizon).alias("_return"))
    return returns.select("instrument_id", F.col("trade_date").alias("snapshot_date"), F.lead("_return", horizon).over(by_date).alias("outcome"),
                          F.lead("trade_date", horizon).over(by_date).alias("_known_on"))


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ridge regression of each month from its sums of products; the constant isn't penalised."""
    size = len(INPUTS) + 1
    penalty = np.diag([0.0] + [1.0] * len(INPUTS))
    for batch in batches:
        sums = np.array(batch["_sums"].tolist(), float).reshape(len(batch), size, size + 1)
        weights = [list(np.linalg.solve(month[:, :size] + penalty, month[:, size])) for month in sums]
        yield pd.DataFrame({"_month": batch["_month"], "trained_on": batch["trained_on"], "_weights": weights})


def monthly_models(rows: DataFrame) -> DataFrame:
    """One model a month, fitted on all rows whose outcome was known before the month began.

    A fit needs no more than sums of products. They are taken once per month in which outcomes became known and
    added up over the months, so no row is read twice and nothing but a few numbers a month leaves the tasks.
    """
    terms = [F.lit(1.0), *(F.col(name) for name in INPUTS)]
    products = [F.sum(a * b).alias(f"_{i}_{j}") for i, a in enumerate(terms) for j, b in enumerate([*terms, F.col("outcome")])]
    names = [f"_{i}_{j}" for i in range(len(terms)) for j in range(len(terms) + 1)]
    learnt = rows.where("outcome is not null").groupBy(F.trunc("_known_on", "month").alias("_month")).agg(
        F.count(F.lit(1)).alias("_n"), *products)
    months = rows.select(F.trunc("snapshot_date", "month").alias("_month")).distinct().join(learnt, "_month", "full_outer")
    earlier = Window.orderBy("_month").rowsBetween(Window.unboundedPreceding, -1)  # one row a month
    summed = months.select("_month", F.sum("_n").over(earlier).alias("trained_on"),
                           F.array(*(F.sum(name).over(earlier) for name in names)).alias("_sums")).where("trained_on > 0")
    return summed.mapInPandas(_solve, "_month date, trained_on long, _weights array<double>")


def forecast_rows(features: DataFrame, series: DataFrame) -> DataFrame:
    """Every member's ranked features of each date with what came of them, from a feature snapshot and adjusted closes.

    The closes may begin with the first snapshot date, as outcomes look only ahead.
    """
    return ranked_features(features).join(outcomes(series), ["snapshot_date", "instrument_id"], "left")


def walk_forward_forecast(features: DataFrame, series: DataFrame) -> DataFrame:
    return forecasts(forecast_rows(features, series))


def forecasts(rows: DataFrame) -> DataFrame:
    """Forecast of every member's next 20-row return, next to the outcome where it is known by now.

    ``rows`` is :func:`forecast_rows`, best stored, as it is read for the models and again for the forecasts. Months
    before the first known outcome have no model, and so no rows.
    """
    models = F.broadcast(monthly_models(rows))
    forecast = F.col("_weights")[0]
    for place, name in enumerate(INPUTS, 1):
        forecast = forecast + F.col("_weights")[place] * F.col(name)
    return rows.withColumn("_month", F.trunc("snapshot_date", "month")).join(models, "_month").select(
        "snapshot_date", "instrument_id", forecast.alias("forecast"), "outcome", "trained_on")
