-- Ten most liquid rows of every load-day partition.
WITH r AS (SELECT *, make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS report_date, CASE WHEN volume_24h IS NULL OR market_cap_usd IS NULL OR market_cap_usd = 0 THEN NULL WHEN isnan(volume_24h) OR isnan(market_cap_usd) THEN CAST('NaN' AS DOUBLE) ELSE CASE WHEN isnan((volume_24h / market_cap_usd)) OR isinf((volume_24h / market_cap_usd)) THEN (volume_24h / market_cap_usd) ELSE CAST(ROUND(CAST(CAST((volume_24h / market_cap_usd) AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) END END AS liquidity_ratio FROM price_history),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year, month, day
                               ORDER BY liquidity_ratio DESC NULLS LAST, coin_id ASC NULLS LAST, snapshot_ts ASC) AS rn
  FROM r)
SELECT coin_id, symbol, liquidity_ratio, report_date FROM ranked WHERE rn <= 10
