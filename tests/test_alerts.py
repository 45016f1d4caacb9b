"""Price alerts that late rows correct.  All prices are made up."""

import datetime as dt
import random

from marketlake.schemas import SILVER_SCHEMA
from marketlake.session import new_run_dir
from marketlake.streaming.alerts import read_price_alerts, stream_price_alerts
from marketlake.streaming.jobs import read_stream


def row(coin, at, price, run=0):
    t = dt.datetime(2026, 3, 1) + dt.timedelta(hours=at)
    ran = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=run)
    return (coin, "x", "x", price, 1.0, 1.0, ran, t, t.date(), "2026", "03", "01")


def expected(rows):
    quotes = {}
    for r in rows:
        if r[0] is not None and r[3] is not None and 0 < r[3] < float("inf"):
            quotes[r[0], r[7]] = max(quotes.get((r[0], r[7]), (r[6], r[3])), (r[6], r[3]))
    found, before = set(), {}
    for (coin, at), (_, price) in sorted(quotes.items()):
        if coin in before:
            change = (price - before[coin][1]) / before[coin][1] * 100
            if abs(change) >= 5:
                found.add((coin, at, price, *before[coin], round(change, 2)))
        before[coin] = (at, price)
    return found


class Stream:
    """Each part arrives after a restart from the checkpoint."""

    def __init__(self, spark):
        self.spark, self.root, self.rows = spark, new_run_dir(spark, "alerts"), []

    def add(self, *rows):
        self.spark.createDataFrame(rows, SILVER_SCHEMA).write.mode("append").parquet(f"{self.root}/source")
        self.rows += rows
        source = read_stream(self.spark, f"{self.root}/source", SILVER_SCHEMA)
        stream_price_alerts(source, f"{self.root}/alerts", f"{self.root}/checkpoint").awaitTermination()
        found = [tuple(r) for r in read_price_alerts(self.spark, f"{self.root}/alerts").collect()]
        assert len(found) == len(set(found)) and set(found) == expected(self.rows)
        return {r[:2] for r in found}


def test_a_late_row_withdraws_and_adds_alerts_after_a_restart(spark):
    stream = Stream(spark)
    day2 = dt.datetime(2026, 3, 2)
    assert stream.add(row("a", 0, 100.0), row("a", 24, 106.0), row("b", 0, 1.0)) == {("a", day2)}
    # A quote in between makes the move to the next day a small one.
    assert stream.add(row("a", 12, 103.0)) == set()
    # One long after it, loaded again with another price, moves the border of the day.
    assert stream.add(row("a", 12, 50.0, run=1), row("a", 12, 50.0, run=1)) == {("a", dt.datetime(2026, 3, 1, 12)), ("a", day2)}


def test_alerts_do_not_depend_on_the_order_of_arrival(spark):
    rng = random.Random(2)
    prices = [None, float("nan"), float("inf"), 0.0, -1.0, *(100.0 + 2 * i for i in range(12))]
    rows = [row(rng.choice(["a", "b", None]), rng.randrange(0, 200, 5), rng.choice(prices), rng.randrange(3)) for _ in range(150)]
    stream = Stream(spark)
    for part in (rows[:50], rows[50:140], rows[140:] + rows[:20]):
        stream.add(*part)
