-- NULL and NaN prices become 0.0.
SELECT coin_id, symbol, name,
       CASE WHEN price_usd IS NULL OR isnan(price_usd) THEN 0.0 ELSE price_usd END AS price_usd,
       market_cap_usd, volume_24h, processed_at, snapshot_ts, snapshot_date, year, month, day
FROM price_history
