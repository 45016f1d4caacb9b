-- Silver cleaning: drop rows without coin_id, keep the latest load per (coin_id, snapshot_ts),
-- zero missing prices, forward-fill volumes from strictly earlier snapshots of the kept rows.
WITH kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
             PARTITION BY coin_id, snapshot_ts
             ORDER BY processed_at DESC, symbol ASC NULLS FIRST, name ASC NULLS FIRST, price_usd ASC NULLS FIRST,
                      market_cap_usd ASC NULLS FIRST, volume_24h ASC NULLS FIRST) AS rn
    FROM price_history WHERE coin_id IS NOT NULL) WHERE rn = 1)
SELECT coin_id, symbol, name,
       CASE WHEN price_usd IS NULL OR isnan(price_usd) THEN 0.0 ELSE price_usd END AS price_usd,
       market_cap_usd,
       coalesce(volume_24h, last_value(volume_24h IGNORE NULLS) OVER (
         PARTITION BY coin_id ORDER BY snapshot_ts ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS volume_24h,
       processed_at, snapshot_ts, snapshot_date, year, month, day
FROM kept
