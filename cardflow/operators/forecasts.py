"""Forecasts of monthly spend by exponential smoothing.

A branch's month usually follows the months before it, but now and then holds
one very large purchase. Each month is therefore smoothed only as far as it
lies within the usual distance from its forecast, so that a single purchase
moves neither level nor season.
"""

from __future__ import annotations

from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.functions import cents
from cardflow.operators.upserts import latest_transactions

YEAR = 12
#: Weights of the newest month in level, trend and season, tried on each branch's own past.
LEVEL_WEIGHTS, TREND_WEIGHTS, SEASON_WEIGHTS = (0.02, 0.1, 0.3), (0.0, 0.05), (0.0, 0.1)
#: How much of its trend a forecast keeps from month to month.
DAMPING = 0.9
#: Distance from its forecast within which a month counts in full, in median distances.
USUAL = 2.0


def smooth(spend: np.ndarray, weights: tuple[float, float, float], ahead: int) -> tuple[float, np.ndarray]:
    """Mean distance of each month from the forecast made before it, and the forecast of the next months."""
    level_weight, trend_weight, season_weight = weights
    level, trend, season = float(np.median(spend)), 0.0, np.zeros(YEAR)
    usual = USUAL * float(np.median(np.abs(spend - level)))
    missed = 0.0
    for month, value in enumerate(spend):
        expected = level + DAMPING * trend + season[month % YEAR]
        missed += abs(value - expected)
        error = float(np.clip(value - expected, -usual, usual))
        level, trend = level + DAMPING * trend + level_weight * error, DAMPING * trend + trend_weight * level_weight * error
        season[month % YEAR] += season_weight * error
    trends = trend * np.cumsum(DAMPING ** np.arange(1, ahead + 1))
    return missed / max(len(spend), 1), level + trends + season[(len(spend) + np.arange(ahead)) % YEAR]


def next_year(spend: np.ndarray) -> np.ndarray:
    """The next twelve months after ``spend``, by the weights that would have missed its months least."""
    if not len(spend):
        return np.zeros(YEAR)
    tried = [smooth(spend, weights, YEAR) for weights in product(LEVEL_WEIGHTS, TREND_WEIGHTS, SEASON_WEIGHTS)]
    return min(tried, key=lambda t: t[0])[1]


def _month_number(month: str) -> int:
    return int(month[:4]) * YEAR + int(month[4:]) - 1


def branch_spend_forecast(tx: DataFrame, last_month: str = "202112") -> DataFrame:
    """Each branch's spend in the year up to ``last_month`` and the year after it, forecast from the time before.

    Returns BRANCH_CODE, MONTH, PERIOD ("test" or "future"), ACTUAL, FORECAST
    and LAST_YEAR, the spend of the same month a year earlier (null for the
    future). A branch's months count from its first one; months without
    transactions are 0. A branch that is new in a test year is forecast as 0.
    """
    end = _month_number(last_month)
    month = F.substring("TIMEID", 1, 6)
    known = latest_transactions(tx).where(F.col("BRANCH_CODE").isNotNull() & (month <= last_month))
    # One row for each branch and month, however many transactions there are.
    months = known.groupBy("BRANCH_CODE", month.alias("MONTH")).agg(F.coalesce(F.sum(cents("TRANSACTION_VALUE")), F.lit(0)).alias("CENTS"))

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        real = rows[rows.MONTH.str.fullmatch(r"\d{4}(0[1-9]|1[0-2])")]
        numbers = real.MONTH.map(_month_number)
        start = min([*numbers, end - 2 * YEAR + 1])
        spend = np.zeros(end - start + 1)
        spend[numbers - start] = real.CENTS / 100
        first = int(min([*numbers, end + 1])) - start
        test, future = next_year(spend[first:-YEAR]), next_year(spend[first:])
        ahead = np.arange(end - YEAR + 1, end + YEAR + 1)
        return pd.DataFrame({
            "BRANCH_CODE": rows.BRANCH_CODE.iloc[0], "MONTH": [f"{n // YEAR:04d}{n % YEAR + 1:02d}" for n in ahead],
            "PERIOD": ["test"] * YEAR + ["future"] * YEAR, "ACTUAL": [*spend[-YEAR:], *[None] * YEAR],
            "FORECAST": [*test, *future], "LAST_YEAR": [*spend[-2 * YEAR:-YEAR], *[None] * YEAR]})

    return months.groupBy("BRANCH_CODE").applyInPandas(
        forecast, "BRANCH_CODE int, MONTH string, PERIOD string, ACTUAL double, FORECAST double, LAST_YEAR double")


def forecast_errors(forecast: DataFrame) -> DataFrame:
    """Summed distance from the test year's spend: of the forecast, and of last year's figures."""
    return forecast.where("PERIOD = 'test'").agg(
        F.sum(F.abs(F.col("FORECAST") - F.col("ACTUAL"))).alias("FORECAST_ERROR"),
        F.sum(F.abs(F.col("LAST_YEAR") - F.col("ACTUAL"))).alias("LAST_YEAR_ERROR"))
