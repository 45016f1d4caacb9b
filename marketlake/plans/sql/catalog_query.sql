-- The dashboard's leaders query over the registered leaders table.
SELECT symbol, price_usd, market_cap_usd, CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date
FROM leaders_archive
ORDER BY market_cap_usd DESC NULLS LAST, 4, symbol
LIMIT 10
