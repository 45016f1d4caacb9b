"""Table schemas of the lakehouse layers.

Silver keeps the six fields of a fetched asset object, typed, plus the fetch
time (``snapshot_ts``, UTC wall clock), its date, the load-run time
(``processed_at``) and zero-padded partition strings.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

# Fields read from each fetched asset object, in bronze order.
BRONZE_FIELDS = ["id", "symbol", "name", "current_price", "market_cap", "total_volume"]
BRONZE_NUMBER_FIELDS = ["current_price", "market_cap", "total_volume"]

BRONZE_SCHEMA = StructType(
    [StructField(f, StringType()) for f in BRONZE_FIELDS]
    + [StructField("snapshot_ts", TimestampNTZType()), StructField("_corrupt_record", StringType())]
)

# Records landed as JSON lines keep the fetch time next to the asset fields.
LANDED_RECORD_SCHEMA = StructType(
    [StructField("snapshot_ts", TimestampNTZType())] + [StructField(f, StringType()) for f in BRONZE_FIELDS]
)

SILVER_PARTITIONS = ["year", "month", "day"]
SILVER_COLUMNS = [
    "coin_id",
    "symbol",
    "name",
    "price_usd",
    "market_cap_usd",
    "volume_24h",
    "processed_at",
    "snapshot_ts",
    "snapshot_date",
    "year",
    "month",
    "day",
]
SILVER_SCHEMA = StructType(
    [
        StructField("coin_id", StringType()),
        StructField("symbol", StringType()),
        StructField("name", StringType()),
        StructField("price_usd", DoubleType()),
        StructField("market_cap_usd", DoubleType()),
        StructField("volume_24h", DoubleType()),
        StructField("processed_at", TimestampType()),
        StructField("snapshot_ts", TimestampNTZType()),
        StructField("snapshot_date", DateType()),
        StructField("year", StringType()),
        StructField("month", StringType()),
        StructField("day", StringType()),
    ]
)

LEADERS_COLUMNS = ["coin_id", "symbol", "price_usd", "market_cap_usd", "report_date"]
LIQUIDITY_COLUMNS = ["coin_id", "symbol", "liquidity_ratio", "report_date"]
TRENDS_COLUMNS = [
    "coin_id",
    "symbol",
    "initial_price",
    "current_price",
    "avg_price_period",
    "price_change_pct",
    "report_date",
]

# Gold tables: name -> (column DDL without the partition column, columns in order).
GOLD_TABLES = {
    "market_leaders": (
        "coin_id STRING, symbol STRING, price_usd DOUBLE, market_cap_usd DOUBLE",
        LEADERS_COLUMNS,
    ),
    "liquidity_analysis": (
        "coin_id STRING, symbol STRING, liquidity_ratio DOUBLE",
        LIQUIDITY_COLUMNS,
    ),
    "coin_trends": (
        "coin_id STRING, symbol STRING, initial_price DOUBLE, current_price DOUBLE, "
        "avg_price_period DOUBLE, price_change_pct DOUBLE",
        TRENDS_COLUMNS,
    ),
}

SILVER_DDL = (
    "coin_id STRING, symbol STRING, name STRING, price_usd DOUBLE, market_cap_usd DOUBLE, "
    "volume_24h DOUBLE, processed_at TIMESTAMP, snapshot_ts TIMESTAMP_NTZ, snapshot_date DATE"
)

COUNT_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("report_date", DateType()),
        StructField("row_count", LongType()),
    ]
)
