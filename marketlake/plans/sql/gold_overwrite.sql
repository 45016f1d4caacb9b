-- Leaders archive with its busiest report date replaced by that date's distinct rows.
WITH t AS (SELECT coin_id, symbol, price_usd, market_cap_usd, CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS report_date FROM leaders_archive),
d AS (SELECT report_date AS d FROM t GROUP BY report_date ORDER BY count(*) DESC, report_date LIMIT 1)
SELECT t.* FROM t, d WHERE t.report_date <> d.d
UNION ALL
SELECT DISTINCT t.* FROM t, d WHERE t.report_date = d.d
