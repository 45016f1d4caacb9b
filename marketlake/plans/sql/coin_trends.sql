-- Per (coin_id, symbol) up to the latest load day: first/latest price, mean and change.
WITH as_of AS (SELECT max(make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER))) AS d FROM price_history),
g AS (
  SELECT coin_id, symbol,
         arg_min_null(price_usd, (CAST(epoch_us(snapshot_ts) AS HUGEINT) * 100000000000000000 + epoch_us(processed_at) + 50000000000000000)) AS initial_price,
         arg_max_null(price_usd, (CAST(epoch_us(snapshot_ts) AS HUGEINT) * 100000000000000000 + epoch_us(processed_at) + 50000000000000000)) AS current_price,
         avg(price_usd) AS avg_price_period,
         any_value(as_of.d) AS report_date
  FROM price_history, as_of
  WHERE snapshot_date <= as_of.d
  GROUP BY coin_id, symbol)
SELECT coin_id, symbol, initial_price, current_price, avg_price_period,
       CASE WHEN initial_price IS NULL OR current_price IS NULL OR initial_price = 0 THEN NULL ELSE CASE WHEN isnan(((current_price - initial_price) / initial_price * 100)) OR isinf(((current_price - initial_price) / initial_price * 100)) THEN ((current_price - initial_price) / initial_price * 100) ELSE CAST(ROUND(CAST(CAST(((current_price - initial_price) / initial_price * 100) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END END AS price_change_pct, report_date
FROM g
