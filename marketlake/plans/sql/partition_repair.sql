-- Rows per registered gold table and report date, read after the partition repair.
SELECT 'market_leaders' AS table_name, CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date, count(*) AS row_count FROM leaders_archive GROUP BY 2
UNION ALL
SELECT 'liquidity_analysis', CAST(strptime(report_date, '%Y-%m-%d') AS DATE), count(*) FROM liquidity_archive GROUP BY 2
UNION ALL
SELECT 'coin_trends', CAST(strptime(report_date, '%Y-%m-%d') AS DATE), count(*) FROM trends_archive GROUP BY 2
