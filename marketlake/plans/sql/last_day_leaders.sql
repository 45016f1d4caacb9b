-- Ten largest assets by cap on the last snapshot date, each asset's latest row.
WITH last_day AS (SELECT max(snapshot_date) AS d FROM price_history),
ranked AS (
  SELECT p.*, row_number() OVER (PARTITION BY coin_id ORDER BY snapshot_ts DESC, processed_at DESC, symbol ASC NULLS FIRST, name ASC NULLS FIRST, price_usd ASC NULLS FIRST, market_cap_usd ASC NULLS FIRST, volume_24h ASC NULLS FIRST) AS rn
  FROM price_history p, last_day
  WHERE p.snapshot_date = last_day.d AND p.coin_id IS NOT NULL)
SELECT coin_id, symbol, price_usd, market_cap_usd, snapshot_date AS report_date
FROM ranked WHERE rn = 1
ORDER BY market_cap_usd DESC NULLS LAST, coin_id
LIMIT 10
