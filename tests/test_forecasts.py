"""Monthly forecasts: season and trend found in made-up series, and better than last year's figures on held-out months."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardflow.operators import forecasts, upserts
from cardflow.plans.inputs import CardInputs


def test_level_trend_season_and_outliers():
    rng = np.random.default_rng(1)
    months = np.arange(72)
    spend = 1000 + 300 * np.sin(months * np.pi / 6) + rng.normal(0, 20, 72)
    spend[[7, 30, 50]] += 50_000  # single very large purchases
    ahead = np.arange(72, 84)
    assert np.abs(forecasts.next_year(spend) - 1000 - 300 * np.sin(ahead * np.pi / 6)).mean() < 150
    assert np.abs(forecasts.next_year(np.full(5, 7.0)) - 7).max() < 1e-9
    assert forecasts.next_year(np.zeros(0)).tolist() == [0] * 12


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_beats_last_years_figures(spark, size):
    tx = CardInputs(spark, f"{os.environ['TEST_DATA_DIR']}/{size}").transactions
    result = forecasts.branch_spend_forecast(tx).cache()
    error = forecasts.forecast_errors(result).first()
    assert error.FORECAST_ERROR <= 0.8 * error.LAST_YEAR_ERROR
    known = upserts.latest_transactions(tx).where("BRANCH_CODE IS NOT NULL AND TIMEID < '202113'")
    assert result.count() == 24 * known.select("BRANCH_CODE").distinct().count() == result.dropDuplicates(["BRANCH_CODE", "MONTH"]).count()
    year = known.where("TIMEID LIKE '2021%'").agg(F.sum(F.round("TRANSACTION_VALUE", 2))).first()[0]
    assert result.agg(F.sum("ACTUAL")).first()[0] == pytest.approx(year, rel=1e-6)

    # Test forecasts know nothing of the test year, future ones nothing after it.
    changed = tx.withColumn("TRANSACTION_VALUE", F.when(F.col("TIMEID") > "2021", 1.0).otherwise(F.col("TRANSACTION_VALUE")))
    blind = forecasts.branch_spend_forecast(changed).where("PERIOD = 'test'").select("BRANCH_CODE", "MONTH", "FORECAST")
    assert blind.exceptAll(result.select("BRANCH_CODE", "MONTH", "FORECAST")).where(F.col("BRANCH_CODE").isNotNull()).isEmpty()
