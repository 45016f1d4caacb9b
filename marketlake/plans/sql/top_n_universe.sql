-- Per snapshot date, top 100 assets by cap from each asset's latest row that day.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id, snapshot_date ORDER BY snapshot_ts DESC, processed_at DESC, symbol ASC NULLS FIRST, name ASC NULLS FIRST, price_usd ASC NULLS FIRST, market_cap_usd ASC NULLS FIRST, volume_24h ASC NULLS FIRST) AS rn
    FROM price_history WHERE coin_id IS NOT NULL) WHERE rn = 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap_usd DESC NULLS LAST, coin_id) AS rank
  FROM latest)
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, coin_id, symbol, market_cap_usd FROM ranked WHERE rank <= 100
