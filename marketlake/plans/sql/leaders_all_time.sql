-- Ten largest published leader rows by cap across all report dates.
SELECT symbol, price_usd, market_cap_usd, CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date
FROM leaders_archive
ORDER BY market_cap_usd DESC NULLS LAST, CAST(strptime(report_date, '%Y-%m-%d') AS DATE), coin_id, symbol, price_usd
LIMIT 10
