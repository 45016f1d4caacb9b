"""Landing, backfill and payload encoding checked against a plain reading of the same rows."""

import datetime as dt
import json
import math
import os
from collections import Counter

import pytest
from pyspark.errors import AnalysisException

from marketlake.operators.bronze import bronze_rows
from marketlake.plans import runs
from marketlake.sources import landing
from marketlake.sources.landing import read_landing_day
from tests import bodies
from tests.compare import duck, same_rows
from tests.test_payload import fetch_ts

FIELDS = ("id", "symbol", "name", "current_price", "market_cap", "total_volume")


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_bronze_landing_round_trip(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    expected = []
    for key, body in duck(tables).execute("SELECT object_key, body FROM fetch_files").fetchall():
        state, elements = bodies.decode(body)
        for el in elements:
            expected.append([fetch_ts(key)] + [bodies.text(el, f) for f in FIELDS])
    got = runs.bronze_landing(spark, tables).collect()
    ok, why = same_rows(got, expected)
    assert ok, why
    assert any(r.snapshot_ts.microsecond for r in got), "microseconds must survive the round trip"


@pytest.mark.parametrize("mounted", [True, False])
def test_every_fetch_gets_one_new_file_and_no_folder(spark, tmp_path, monkeypatch, mounted):
    if not mounted:
        monkeypatch.setattr(landing, "_mounted_folder", lambda *_: None)
    # Fetches made up for the test: 20 a day, of two assets each, with names that are no plain file names.
    bodies_by_key = {
        f"raw/2026/01/0{day}/_page: é%{n}_0304{n:02d}000007.json": f'[{{"id": "a\\n{n}", "current_price": 1.50}}, {{"id": null}}]'
        for day in (2, 3)
        for n in range(20)
    }
    landed = spark.createDataFrame(list(bodies_by_key.items()), "object_key string, body string")
    root = str(tmp_path / "landing zone")
    for load in (1, 2):
        landing.land_records(bronze_rows(landed, keep=["object_key"]), root)
        for day in (2, 3):
            files, folders = [], 0
            for folder, _, names in os.walk(f"{root}/raw/2026/01/0{day}"):
                folders += 1
                files += [os.path.join(folder, n) for n in names if n[0] not in "._"]
            assert len(files) == 20 * load
            assert folders <= 1 + load, "listing a day must not take longer with every fetch"
            for file in files:
                with open(file, encoding="utf-8") as lines:
                    first, second = map(json.loads, lines)
                assert first["snapshot_ts"] == second["snapshot_ts"] and (first["current_price"], second["id"]) == ("1.50", None)
    got = landing.read_landed_records(spark, landing.landed_record_folders(root)).collect()
    expected = [
        [fetch_ts(key), id_, None, None, price, None, None]
        for key in bodies_by_key
        for id_, price in [(json.loads(bodies_by_key[key])[0]["id"], "1.50"), (None, None)]
    ]
    ok, why = same_rows(got, expected * 2)
    assert ok, why


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_silver_backfill_report(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    files, rows, valid, corrupt = Counter(), Counter(), Counter(), Counter()
    for key, body in duck(tables).execute("SELECT object_key, body FROM fetch_files").fetchall():
        day = fetch_ts(key).date()
        files[day] += 1
        state, elements = bodies.decode(body)
        if state == "corrupt":
            corrupt[day] += 1
            rows[day] += 1
        rows[day] += len(elements)
        valid[day] += sum(1 for el in elements if bodies.text(el, "id") is not None)
    expected = [[d, files[d], rows[d], valid[d], corrupt[d]] for d in files]
    ok, why = same_rows(runs.silver_backfill(spark, tables).collect(), expected)
    assert ok, why


def _json_value(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def test_payload_encode_matches_deduplicated_rows(spark, sf0001):
    con = duck(sf0001)
    rows = con.execute(
        """
        SELECT snapshot_ts, coin_id, symbol, name, price_usd, market_cap_usd, volume_24h FROM (
          SELECT *, row_number() OVER (PARTITION BY coin_id, snapshot_ts ORDER BY processed_at DESC,
                   symbol NULLS FIRST, name NULLS FIRST, price_usd NULLS FIRST, market_cap_usd NULLS FIRST,
                   volume_24h NULLS FIRST) AS rn
          FROM price_history WHERE coin_id IS NOT NULL) WHERE rn = 1
        """
    ).fetchall()
    expected = {}
    for ts, coin, sym, name, price, cap, vol in rows:
        expected.setdefault(ts, []).append(
            {"id": coin, "symbol": sym, "name": name, "current_price": _json_value(price),
             "market_cap": _json_value(cap), "total_volume": _json_value(vol)}
        )

    def order(o):
        cap = o["market_cap"]
        return (cap is None, cap != "NaN", -(cap if isinstance(cap, float) else 0), o["id"])

    got = runs.payload_encode(spark, sf0001).collect()
    assert len(got) == len(expected)
    for r in got:
        want = sorted(expected[r.snapshot_ts], key=order)
        assert r.n_assets == len(want)
        assert json.loads(r.payload) == want


def test_files_of_a_day_folder_are_read_whole(spark, tmp_path):
    # Two fetch files made up for the test, one over several lines, and one of another day.
    for key, body in {
        "raw/2026/01/02/top_100_crypto_030405.json": '[\n {"id": "a",\n "current_price": 1.50}\n]',
        "raw/2026/01/02/watch_quorvex_030405000006.json": '[{"id": "b"',
        "raw/2026/01/03/top_100_crypto_030405.json": '[{"id": "c"}]',
    }.items():
        file = tmp_path / key
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(body)
    rows = bronze_rows(read_landing_day(spark, str(tmp_path), dt.date(2026, 1, 2))).collect()
    assert {(r.id, r.current_price, r.snapshot_ts.microsecond, r._corrupt_record) for r in rows} == {
        ("a", "1.50", 0, None),
        (None, None, 6, '[{"id": "b"'),
    }
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_landing_day(spark, str(tmp_path), dt.date(2026, 1, 9))
