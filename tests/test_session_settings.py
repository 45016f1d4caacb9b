"""Results do not depend on the session's time zone or ANSI setting."""

import pytest

from marketlake.plans import runs

NAMES = ["late_files", "freshness", "silver_prices", "coin_trends", "partition_audit", "daily_ohlc", "ffill_volume"]


@pytest.mark.parametrize("name", NAMES)
def test_same_result_in_another_time_zone_and_without_ansi(spark, sf0001, name):
    conf = spark.conf
    before = {k: conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    base = sorted(map(repr, getattr(runs, name)(spark, sf0001).collect()))
    try:
        # A zone with daylight-saving changes, and ANSI off.
        conf.set("spark.sql.session.timeZone", "America/Santiago")
        conf.set("spark.sql.ansi.enabled", "false")
        other = sorted(map(repr, getattr(runs, name)(spark, sf0001).collect()))
    finally:
        for k, v in before.items():
            conf.set(k, v)
    assert other == base
