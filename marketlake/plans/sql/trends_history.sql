-- Trend rows of every load day, over all rows fetched up to that day.
WITH dates AS (SELECT DISTINCT make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS report_date FROM price_history),
g AS (
  SELECT d.report_date, p.coin_id, p.symbol,
         arg_min_null(p.price_usd, (CAST(epoch_us(p.snapshot_ts) AS HUGEINT) * 100000000000000000 + epoch_us(p.processed_at) + 50000000000000000)) AS initial_price,
         arg_max_null(p.price_usd, (CAST(epoch_us(p.snapshot_ts) AS HUGEINT) * 100000000000000000 + epoch_us(p.processed_at) + 50000000000000000)) AS current_price,
         avg(p.price_usd) AS avg_price_period
  FROM dates d JOIN price_history p ON p.snapshot_date <= d.report_date
  GROUP BY d.report_date, p.coin_id, p.symbol)
SELECT coin_id, symbol, initial_price, current_price, avg_price_period,
       CASE WHEN initial_price IS NULL OR current_price IS NULL OR initial_price = 0 THEN NULL ELSE CASE WHEN isnan(((current_price - initial_price) / initial_price * 100)) OR isinf(((current_price - initial_price) / initial_price * 100)) THEN ((current_price - initial_price) / initial_price * 100) ELSE CAST(ROUND(CAST(CAST(((current_price - initial_price) / initial_price * 100) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END END AS price_change_pct, report_date
FROM g
