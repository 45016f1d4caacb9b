-- Per archive and calendar date between its first and last report date: rows and repeated rows.
WITH a AS (
  SELECT 'leaders_archive' AS table_name, CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS rd,
         count(*) AS n, count(DISTINCT {'a': coin_id, 'b': symbol, 'c': price_usd, 'd': market_cap_usd}) AS k
  FROM leaders_archive GROUP BY 1, 2
  UNION ALL
  SELECT 'liquidity_archive', CAST(strptime(report_date, '%Y-%m-%d') AS DATE),
         count(*), count(DISTINCT {'a': coin_id, 'b': symbol, 'c': liquidity_ratio})
  FROM liquidity_archive GROUP BY 1, 2
  UNION ALL
  SELECT 'trends_archive', CAST(strptime(report_date, '%Y-%m-%d') AS DATE),
         count(*), count(DISTINCT {'a': coin_id, 'b': symbol, 'c': initial_price, 'd': current_price, 'e': avg_price_period, 'f': price_change_pct})
  FROM trends_archive GROUP BY 1, 2),
span AS (SELECT table_name, min(rd) AS lo, max(rd) AS hi FROM a GROUP BY table_name),
cal AS (SELECT table_name, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS report_date FROM span)
SELECT cal.table_name, cal.report_date, coalesce(a.n, 0) AS row_count, coalesce(a.n - a.k, 0) AS repeated_rows
FROM cal LEFT JOIN a ON a.table_name = cal.table_name AND a.rd = cal.report_date
