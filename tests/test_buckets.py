"""The previous-value search gives the same answer whatever its bucket width."""

import pytest

from marketlake.operators import audit, quality, stats
from marketlake.sources.tables import read_prices


@pytest.mark.parametrize("seconds", [60, 86400 * 400])
def test_bucket_width_does_not_change_results(spark, sf001, seconds):
    prices = read_prices(spark, sf001)
    base = sorted(map(repr, quality.ffill_volume(prices).collect()))
    assert sorted(map(repr, quality.ffill_volume(prices, bucket_seconds=seconds).collect())) == base
    renames = sorted(map(repr, audit.symbol_renames(prices).collect()))
    assert sorted(map(repr, audit.symbol_renames(prices, bucket_seconds=seconds).collect())) == renames
    vol = {(r.coin_id, r.snapshot_date): (r.returns, r.volatility) for r in stats.price_volatility(prices).collect()}
    other = stats.price_volatility(prices, bucket_seconds=seconds).collect()
    assert {(r.coin_id, r.snapshot_date): r.returns for r in other} == {k: v[0] for k, v in vol.items()}
    for r in other:
        base = vol[(r.coin_id, r.snapshot_date)][1]
        assert (base is None and r.volatility is None) or abs(base - r.volatility) <= 1e-12 * max(1.0, abs(base))
