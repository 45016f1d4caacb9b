-- Ten rows with the largest cap in the latest load-day partition.
WITH parts AS (SELECT *, make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS pdate FROM price_history),
as_of AS (SELECT max(pdate) AS d FROM parts)
SELECT coin_id, symbol, price_usd, market_cap_usd, pdate AS report_date
FROM parts, as_of WHERE parts.pdate = as_of.d
ORDER BY market_cap_usd DESC NULLS LAST, coin_id ASC NULLS LAST, snapshot_ts ASC
LIMIT 10
