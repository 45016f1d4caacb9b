-- NULL volumes take the asset's latest non-NULL volume at a strictly earlier (snapshot_ts, processed_at).
WITH keys AS (
  SELECT coin_id, snapshot_ts, processed_at, max(volume_24h) AS v
  FROM price_history WHERE coin_id IS NOT NULL GROUP BY ALL),
prev AS (
  SELECT coin_id, snapshot_ts, processed_at,
         last_value(v IGNORE NULLS) OVER (PARTITION BY coin_id ORDER BY snapshot_ts, processed_at
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pv
  FROM keys)
SELECT p.coin_id, p.symbol, p.name, p.price_usd, p.market_cap_usd,
       CASE WHEN p.volume_24h IS NULL AND p.coin_id IS NOT NULL THEN prev.pv ELSE p.volume_24h END AS volume_24h,
       p.processed_at, p.snapshot_ts, p.snapshot_date, p.year, p.month, p.day
FROM price_history p
LEFT JOIN prev ON prev.coin_id = p.coin_id AND prev.snapshot_ts = p.snapshot_ts AND prev.processed_at = p.processed_at
