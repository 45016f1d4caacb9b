"""Body decoding, validation and profiling checked against a plain-Python reading of every body."""

import datetime as dt
import os
import re
from collections import Counter

import pytest

from marketlake.plans import runs
from tests import bodies
from tests.compare import duck, same_rows

DATASETS = ["sf0.01", "odd"]
NUMBERS = ["current_price", "market_cap", "total_volume"]


def fetch_rows(tables):
    return duck(tables).execute("SELECT file_id, object_key, body FROM fetch_files").fetchall()


def fetch_ts(key):
    m = re.search(r"(\d{4})/(\d{2})/(\d{2})/([^/]*)$", key)
    digits = re.search(r"\d{6,}", m.group(4)).group(0)
    micros = int(digits[6:12].ljust(6, "0")) if len(digits) > 6 else 0
    return dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)), int(digits[0:2]), int(digits[2:4]), int(digits[4:6]), micros)


@pytest.mark.parametrize("dataset", DATASETS)
def test_payload_rows(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    expected = []
    for file_id, _, body in fetch_rows(tables):
        state, elements = bodies.decode(body)
        for pos, el in enumerate(elements):
            row = [file_id, pos]
            row += [el[f] if bodies.kind(el, f) == "string" else None for f in ("id", "symbol", "name")]
            for f in NUMBERS:
                k = bodies.kind(el, f)
                if k == "number":
                    row.append(el[f].value)
                elif k == "string":
                    row.append(bodies.number_from_text(el[f], allow_infinity=False))
                else:
                    row.append(None)
            expected.append(row)
    ok, why = same_rows(runs.payload_rows(spark, tables).collect(), expected)
    assert ok, why


@pytest.mark.parametrize("dataset", DATASETS)
def test_schema_validation(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    expected = []
    for file_id, _, body in fetch_rows(tables):
        state, elements = bodies.decode(body)
        if state == "corrupt":
            expected.append([file_id, None, None, "corrupt_file"])
        for pos, el in enumerate(elements):
            reason = None
            if bodies.kind(el, "id") != "string":
                reason = "missing_id"
            else:
                for f in NUMBERS:
                    k = bodies.kind(el, f)
                    if k == "other" or (k == "string" and not bodies.is_number_text(el[f])):
                        reason = "bad_number"
            expected.append([file_id, pos, bodies.text(el, "id"), reason])
    ok, why = same_rows(runs.schema_validation(spark, tables).collect(), expected)
    assert ok, why


@pytest.mark.parametrize("dataset", DATASETS)
def test_payload_profile(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    counts = {}
    for _, _, body in fetch_rows(tables):
        _, elements = bodies.decode(body)
        for el in elements:
            if not isinstance(el, dict):
                continue
            for name in el:
                c = counts.setdefault(name, Counter())
                c["present"] += 1
                c[bodies.kind(el, name)] += 1
    expected = [
        [n, c["present"], c["null"], c["string"], c["number"], c["other"]] for n, c in counts.items()
    ]
    ok, why = same_rows(runs.payload_profile(spark, tables).collect(), expected)
    assert ok, why


@pytest.mark.parametrize("dataset", DATASETS)
def test_silver_prices(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    expected = []
    for _, key, body in fetch_rows(tables):
        state, elements = bodies.decode(body)
        ts = fetch_ts(key)
        if state == "corrupt":
            elements = [None]
        for el in elements:
            row = [bodies.text(el, "id"), bodies.text(el, "symbol"), bodies.text(el, "name")]
            row += [bodies.number_from_text(bodies.text(el, f)) for f in NUMBERS]
            d = ts.date()
            row += [runs.RUN_AT, ts, d, f"{d:%Y}", f"{d:%m}", f"{d:%d}"]
            expected.append(row)
    ok, why = same_rows(runs.silver_prices(spark, tables).collect(), expected)
    assert ok, why


@pytest.mark.parametrize("dataset", DATASETS)
def test_batch_check(spark, data_root, dataset):
    tables = os.path.join(data_root, dataset)
    files, valid = Counter(), Counter()
    for _, key, body in fetch_rows(tables):
        day = fetch_ts(key).date()
        files[day] += 1
        _, elements = bodies.decode(body)
        valid[day] += sum(1 for el in elements if bodies.text(el, "id") is not None)
    expected = [[d, files[d], valid[d], valid[d] > 0] for d in files]
    ok, why = same_rows(runs.batch_check(spark, tables).collect(), expected)
    assert ok, why
