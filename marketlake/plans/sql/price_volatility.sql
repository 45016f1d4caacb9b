-- Per asset and snapshot date: count and sample standard deviation of fetch-to-fetch returns.
WITH keys AS (
  SELECT coin_id, snapshot_ts, processed_at, max(price_usd) AS price, min(snapshot_date) AS snapshot_date
  FROM price_history
  WHERE coin_id IS NOT NULL AND price_usd IS NOT NULL AND NOT isnan(price_usd) AND price_usd <> 0
  GROUP BY coin_id, snapshot_ts, processed_at),
r AS (
  SELECT coin_id, snapshot_date,
         price / lag(price) OVER (PARTITION BY coin_id ORDER BY snapshot_ts, processed_at) - 1 AS ret
  FROM keys)
SELECT coin_id, snapshot_date, count(ret) AS returns, stddev_samp(ret) AS volatility
FROM r GROUP BY coin_id, snapshot_date
