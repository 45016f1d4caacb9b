-- Rows of the latest load-day partition.
WITH as_of AS (SELECT max(make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER))) AS d FROM price_history)
SELECT coin_id, symbol, name, price_usd, market_cap_usd, volume_24h, processed_at, snapshot_ts, snapshot_date, year, month, day FROM price_history, as_of WHERE make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) = as_of.d
