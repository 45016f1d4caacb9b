"""Assets that left the list and came back under another id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timecols import MICROS_PER_DAY, ntz_micros
from marketlake.sources.tables import written

# Two names with at most so many edits share one of EDITS + 1 pieces, shifted by at most EDITS letters.
EDITS = 2
DAYS = 7
RATIOS = (0.8, 1.25)


def listed_spans(history: DataFrame) -> DataFrame:
    """Per asset when it was first and last seen, with the price and the compared form of the name it had then.

    A price counts if it is finite and above 0.  Names are compared in lower
    case, by letters and decimal digits only.  Assets without either are left out.
    """
    at, price = ntz_micros(F.col("snapshot_ts")), F.col("price_usd")
    usable = (price > 0) & (price < float("inf"))

    def pick(sign: int, value: Column, known: Column) -> Column:
        """The value of the earliest (sign 1) or latest (-1) row where it is known; the smallest of tied ones."""
        return F.min(F.when(known, F.struct((at * sign).alias("at"), value.alias("value"))))["value"]

    named = F.col("name").isNotNull()
    spans = history.where("coin_id IS NOT NULL").groupBy("coin_id").agg(
        F.min("snapshot_ts").alias("first_seen"),
        F.max("snapshot_ts").alias("last_seen"),
        (-pick(1, -price, usable)).alias("first_price"),
        (-pick(-1, -price, usable)).alias("last_price"),
        pick(1, F.col("name"), named).alias("first_name"),
        pick(-1, F.col("name"), named).alias("last_name"),
    )
    letters = {c: F.regexp_replace(F.lower(c), r"[^\p{L}\p{Nd}]", "") for c in ("first_name", "last_name")}
    return spans.withColumns(letters).where("first_price IS NOT NULL AND first_name != '' AND last_name != ''")


def _pieces(length: Column) -> list[tuple[Column, Column]]:
    """Where the pieces of a name of some length begin, and how long they are."""
    cuts = [F.floor(length * i / (EDITS + 1)).cast("int") for i in range(EDITS + 2)]
    return [(low, high - low) for low, high in zip(cuts, cuts[1:])]


def _key(length: Column, piece: int, text: Column) -> Column:
    return F.struct(length.cast("int").alias("length"), F.lit(piece).alias("piece"), text.alias("text"))


def _candidates(spans: DataFrame) -> DataFrame:
    week = F.lit(DAYS * MICROS_PER_DAY)
    old_length, new_length = F.char_length("last_name"), F.char_length("first_name")
    of_old = F.array(*(_key(old_length, i, F.substring("last_name", low + 1, n)) for i, (low, n) in enumerate(_pieces(old_length))))
    of_new = [
        F.when(low + shift >= 0, _key(new_length + more, i, F.substring("first_name", low + shift + 1, n)))
        for more in range(-EDITS, EDITS + 1)
        for i, (low, n) in enumerate(_pieces(new_length + more))
        for shift in range(-EDITS, EDITS + 1)
    ]
    ended = F.floor(ntz_micros(F.col("last_seen")) / week)
    old = spans.select(
        F.col("coin_id").alias("old_id"), "last_seen", "last_price", "last_name", F.explode(F.array(ended, ended + 1)).alias("week"), of_old.alias("keys")
    )
    new = spans.select(
        F.col("coin_id").alias("new_id"), "first_seen", "first_price", "first_name", F.floor(ntz_micros(F.col("first_seen")) / week).alias("week"),
        F.array_distinct(F.array_compact(F.array(*of_new))).alias("keys"),
    )
    pairs = old.withColumn("key", F.explode("keys")).drop("keys").join(new.withColumn("key", F.explode("keys")).drop("keys"), ["week", "key"])
    between = ntz_micros(F.col("first_seen")) - ntz_micros(F.col("last_seen"))
    compared = pairs.withColumns(
        {
            "between": between,
            "name_distance": F.levenshtein("last_name", "first_name", EDITS),
            "price_ratio": F.col("first_price") / F.col("last_price"),
        }
    )
    fitting = compared.where((F.col("between") > 0) & (F.col("between") <= week) & (F.col("name_distance") >= 0) & F.col("price_ratio").between(*RATIOS))
    return fitting.select("old_id", "new_id", "last_seen", "first_seen", "name_distance", "price_ratio", "between").distinct()


def relisted_assets(history: DataFrame) -> DataFrame:
    """(old_id, new_id, last_seen, first_seen, name_distance, price_ratio) of assets that seem to be listed anew.

    The new id appears within a week after the old one was last seen, under
    nearly the same name and at nearly the same price.  Of several candidates the
    one with the nearest name, then the shortest time between counts, and each id
    is taken once in each role.  In every round all pairs are kept that are the
    best ones of both their ids, which gives what taking them one by one would.
    """
    left = written(_candidates(listed_spans(history)), "relisting-candidates")
    order = ["name_distance", "between", "old_id", "new_id"]
    found = None
    while found is None or not left.isEmpty():
        of_old, of_new = (F.row_number().over(Window.partitionBy(c).orderBy(*order)) for c in ("old_id", "new_id"))
        ranked = left.withColumns({"_old": of_old, "_new": of_new})
        best = written(ranked.where("_old = 1 AND _new = 1").drop("_old", "_new"), "relisted")
        found = best if found is None else found.unionByName(best)
        rest = left.join(best.select("old_id"), "old_id", "left_anti").join(best.select("new_id"), "new_id", "left_anti")
        left = written(rest, "relisting-candidates")
    return found.drop("between")
