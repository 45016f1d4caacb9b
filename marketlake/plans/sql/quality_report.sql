WITH p AS (
  SELECT *, make_date(year::INT, month::INT, day::INT) AS d FROM price_history
), first_load AS (
  SELECT coin_id, snapshot_ts, min(d) AS d FROM p WHERE coin_id IS NOT NULL GROUP BY ALL
), n AS (
  SELECT d, count(*) AS fresh FROM first_load GROUP BY d
), c AS (
  SELECT d, count(*) AS all_rows, count(coin_id) AS known,
    count(*) FILTER (coin_id IS NOT NULL AND (price_usd IS NULL OR isnan(price_usd))) AS price,
    count(*) FILTER (coin_id IS NOT NULL AND (volume_24h IS NULL OR isnan(volume_24h))) AS volume,
    count(*) FILTER (coin_id IS NOT NULL AND epoch_us(processed_at) - epoch_us(snapshot_ts) >= 86400000000) AS stale
  FROM p GROUP BY d
)
SELECT d AS partition_date, 'schema' AS rule, all_rows AS checked, all_rows - known AS failed FROM c
UNION ALL SELECT d, 'price', known, price FROM c
UNION ALL SELECT d, 'volume', known, volume FROM c
UNION ALL SELECT d, 'duplicate', known, known - coalesce(fresh, 0) FROM c LEFT JOIN n USING (d)
UNION ALL SELECT d, 'freshness', known, stale FROM c
