"""Every ready-made run equals its expected-result SQL, evaluated by DuckDB over the same tables."""

import os

import pytest

from marketlake.plans import expected as expected_results
from marketlake.plans import runs
from tests.compare import duck, same_rows

NAMES = sorted(expected_results.expected_sql())
DATASETS = ["sf0.01", "odd"]
TIE_SENSITIVE = {"daily_ohlc"}


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", NAMES)
def test_run_matches_expected_sql(spark, data_root, dataset, name):
    if dataset == "odd" and name in TIE_SENSITIVE:
        pytest.skip("rows tied on (snapshot_ts, processed_at) may give any of their prices")
    tables = os.path.join(data_root, dataset)
    df = getattr(runs, name)(spark, tables)
    expected = duck(tables).execute(expected_results.expected_sql()[name]).fetchall()
    ok, why = same_rows(df.collect(), expected)
    assert ok, f"{name}: {why}"
