from math import log

import pytest
from pyspark.sql import functions as F

from marketlake.operators.market import price_forecast
from marketlake.sources.tables import read_prices


@pytest.fixture(scope="module")
def prices(spark, sf001):
    return read_prices(spark, sf001)


def test_forecast_is_about_as_good_as_the_last_price(prices):
    rows = [r for r in price_forecast(prices).collect() if r.actual_price is not None]
    errors = [abs(log(r.predicted_price / r.actual_price)) for r in rows]
    plain = [abs(log(r.last_price / r.actual_price)) for r in rows]
    assert len(rows) > 100 and sum(errors) <= 1.02 * sum(plain)


def test_forecasts_use_only_earlier_days(prices):
    dates = sorted(r[0] for r in prices.select("snapshot_date").distinct().collect())
    cut = dates[-10]
    changed = prices.withColumn("price_usd", F.when(F.col("snapshot_date") >= F.lit(cut), F.col("price_usd") * 3 + 1).otherwise(F.col("price_usd")))

    def until_cut(rows):
        return {(r.coin_id, r.forecast_date): (r.last_price, round(r.predicted_price, 9)) for r in rows.where(F.col("forecast_date") <= F.lit(cut)).collect()}

    before = until_cut(price_forecast(prices))
    assert before == until_cut(price_forecast(changed)) and before
    assert {r.forecast_date for r in price_forecast(prices).select("forecast_date").distinct().collect()} >= set(dates[-30:])
