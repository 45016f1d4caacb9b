-- Every published liquidity row, highest ratio first.
SELECT symbol, liquidity_ratio, CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date
FROM liquidity_archive
ORDER BY liquidity_ratio DESC NULLS LAST, 3, symbol
