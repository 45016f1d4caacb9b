-- Per asset and snapshot date: open, high, low, close price and distinct fetches.
SELECT coin_id, snapshot_date,
       arg_min_null(price_usd, CAST(epoch_us(snapshot_ts) AS HUGEINT) * 100000000000000000 + epoch_us(processed_at) + 50000000000000000) AS open_price,
       max(price_usd) FILTER (WHERE NOT isnan(price_usd)) AS high_price,
       min(price_usd) FILTER (WHERE NOT isnan(price_usd)) AS low_price,
       arg_max_null(price_usd, CAST(epoch_us(snapshot_ts) AS HUGEINT) * 100000000000000000 + epoch_us(processed_at) + 50000000000000000) AS close_price,
       count(DISTINCT snapshot_ts) AS snapshots
FROM price_history WHERE coin_id IS NOT NULL
GROUP BY coin_id, snapshot_date
