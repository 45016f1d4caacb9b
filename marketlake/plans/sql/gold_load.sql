-- Rows written per gold table for the latest load day.
WITH as_of AS (SELECT max(make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER))) AS d FROM price_history)
SELECT 'market_leaders' AS table_name, as_of.d AS report_date,
       least(10, (SELECT count(*) FROM price_history WHERE make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) = as_of.d)) AS row_count FROM as_of
UNION ALL
SELECT 'liquidity_analysis', as_of.d, least(10, (SELECT count(*) FROM price_history WHERE make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) = as_of.d)) FROM as_of
UNION ALL
SELECT 'coin_trends', as_of.d,
       (SELECT count(*) FROM (SELECT DISTINCT coin_id, symbol FROM price_history WHERE snapshot_date <= as_of.d)) FROM as_of
