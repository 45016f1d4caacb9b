-- Writing and reading back changes no row.
SELECT coin_id, symbol, name, price_usd, market_cap_usd, volume_24h, processed_at, snapshot_ts, snapshot_date, year, month, day FROM price_history
