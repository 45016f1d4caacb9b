-- Every published trend row, oldest report date first.
SELECT CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date, current_price, symbol, price_change_pct
FROM trends_archive ORDER BY 1
