-- Each renewal date's members hold until the next one; a member without a price keeps its last one.
WITH RECURSIVE usable AS (
  SELECT coin_id, snapshot_date AS d,
    CASE WHEN price_usd > 0 AND isfinite(price_usd) THEN price_usd END AS price,
    CASE WHEN market_cap_usd > 0 AND isfinite(market_cap_usd) THEN market_cap_usd END AS cap
  FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id, snapshot_date ORDER BY snapshot_ts DESC, processed_at DESC,
        CASE WHEN NOT isnan(price_usd) THEN price_usd END DESC NULLS LAST,
        CASE WHEN NOT isnan(market_cap_usd) THEN market_cap_usd END DESC NULLS LAST) AS rn
    FROM price_history WHERE coin_id IS NOT NULL)
  WHERE rn = 1
), days AS (
  SELECT DISTINCT snapshot_date AS d FROM price_history
), renewals AS (
  SELECT min(d) AS r, row_number() OVER (ORDER BY min(d)) AS i FROM days GROUP BY date_trunc('month', d)
), members AS (
  SELECT d AS r, coin_id, price, cap FROM usable
  WHERE d IN (SELECT r FROM renewals) AND price IS NOT NULL AND cap IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d ORDER BY cap DESC, coin_id) <= 100
), changes AS (
  SELECT days.d, b.r, sum(m.cap * p.price / m.price) / sum(m.cap) AS change
  FROM days JOIN LATERAL (SELECT max(r) AS r FROM renewals WHERE renewals.r < days.d) b ON b.r IS NOT NULL
  LEFT JOIN members m ON m.r = b.r
  LEFT JOIN LATERAL (
    SELECT arg_max(u.price, u.d) AS price FROM usable u
    WHERE u.coin_id = m.coin_id AND u.d BETWEEN b.r AND days.d AND u.price IS NOT NULL) p ON true
  GROUP BY ALL
), levels AS (
  SELECT i, r, CAST(100 AS DOUBLE) AS level FROM renewals WHERE i = 1
  UNION ALL
  SELECT n.i, n.r, l.level * coalesce(c.change, 1)
  FROM levels l JOIN renewals n ON n.i = l.i + 1 JOIN changes c ON c.d = n.r
)
SELECT days.d AS snapshot_date, coalesce(l.level * coalesce(c.change, 1), 100) AS index_level,
  (SELECT count(*) FROM members WHERE r = (SELECT max(r) FROM renewals WHERE r <= days.d)) AS n_members
FROM days LEFT JOIN changes c USING (d) LEFT JOIN levels l ON l.r = c.r
