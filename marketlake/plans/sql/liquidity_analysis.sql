-- Ten rows with the highest rounded volume/cap ratio in the latest load-day partition.
WITH parts AS (SELECT *, make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS pdate, CASE WHEN volume_24h IS NULL OR market_cap_usd IS NULL OR market_cap_usd = 0 THEN NULL WHEN isnan(volume_24h) OR isnan(market_cap_usd) THEN CAST('NaN' AS DOUBLE) ELSE CASE WHEN isnan((volume_24h / market_cap_usd)) OR isinf((volume_24h / market_cap_usd)) THEN (volume_24h / market_cap_usd) ELSE CAST(ROUND(CAST(CAST((volume_24h / market_cap_usd) AS VARCHAR) AS DECIMAL(38,18)), 4) AS DOUBLE) END END AS liquidity_ratio FROM price_history),
as_of AS (SELECT max(pdate) AS d FROM parts)
SELECT coin_id, symbol, liquidity_ratio, pdate AS report_date
FROM parts, as_of WHERE parts.pdate = as_of.d
ORDER BY liquidity_ratio DESC NULLS LAST, coin_id ASC NULLS LAST, snapshot_ts ASC
LIMIT 10
