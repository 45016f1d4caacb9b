-- Distinct published leader rows with report_date as a date.
SELECT DISTINCT coin_id, symbol, price_usd, market_cap_usd, CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date
FROM leaders_archive
