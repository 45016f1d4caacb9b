-- Per report date, the ten largest gainers and losers by percentage change.
WITH t AS (SELECT *, CAST(strptime(report_date, '%Y-%m-%d') AS DATE) AS rd FROM trends_archive),
moved AS (
  SELECT *, CASE WHEN price_change_pct > 0 THEN 'gainer' ELSE 'loser' END AS direction,
         CASE WHEN price_change_pct > 0 THEN price_change_pct ELSE -price_change_pct END AS strength
  FROM t WHERE price_change_pct IS NOT NULL AND NOT isnan(price_change_pct) AND price_change_pct <> 0),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rd, direction ORDER BY strength DESC, coin_id ASC NULLS LAST, symbol ASC NULLS LAST) AS rank
  FROM moved)
SELECT rd AS report_date, direction, CAST(rank AS INTEGER) AS rank, coin_id, symbol, price_change_pct
FROM ranked WHERE rank <= 10
