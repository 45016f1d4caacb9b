"""Landing-zone object keys: ``raw/YYYY/MM/DD/<file>.json``.

The folder is the fetch date.  The file name carries the fetch time as its
first run of at least six digits: digits 1-6 are HHMMSS and digits 7-12,
when present, the microseconds (watch-list files).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.timecols import MICROS_PER_SECOND

FOLDER_PATTERN = r"(\d{4})/(\d{2})/(\d{2})/[^/]*$"


def folder_date(key: Column) -> Column:
    """The date of the day folder a key sits in."""
    y = F.regexp_extract(key, FOLDER_PATTERN, 1)
    m = F.regexp_extract(key, FOLDER_PATTERN, 2)
    d = F.regexp_extract(key, FOLDER_PATTERN, 3)
    return F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd")


def in_folders(key: Column, days: list[dt.date]) -> Column:
    """Keys in the folders of the given days, as prefixes that Parquet can prune by."""
    return reduce(or_, (key.startswith(f"raw/{day:%Y/%m/%d}/") for day in days), F.lit(False))


def file_name(key: Column) -> Column:
    return F.regexp_extract(key, r"([^/]*)$", 1)


def fetch_ts(key: Column) -> Column:
    """Fetch time of a key: folder date plus the time in the file name (zone-less UTC)."""
    digits = F.regexp_extract(file_name(key), r"(\d{6,})", 1)
    hh = F.substring(digits, 1, 2).try_cast("long")
    mi = F.substring(digits, 3, 2).try_cast("long")
    ss = F.substring(digits, 5, 2).try_cast("long")
    frac = F.rpad(F.substring(digits, 7, 6), 6, "0").try_cast("long")
    micros = ((hh * 60 + mi) * 60 + ss) * MICROS_PER_SECOND + frac
    day = folder_date(key)
    return F.when((F.length(digits) >= 6) & day.isNotNull(), F.timestamp_add("MICROSECOND", micros, day.cast("timestamp_ntz")))


def day_folder(root: str, day) -> str:
    """Folder of one fetch day under a landing root."""
    return f"{root.rstrip('/')}/raw/{day:%Y/%m/%d}"
