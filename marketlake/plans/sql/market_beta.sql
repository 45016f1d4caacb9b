WITH usable AS (
  SELECT coin_id, snapshot_date AS d,
    CASE WHEN price_usd > 0 AND isfinite(price_usd) THEN price_usd END AS price,
    CASE WHEN market_cap_usd > 0 AND isfinite(market_cap_usd) THEN market_cap_usd END AS cap
  FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id, snapshot_date ORDER BY snapshot_ts DESC, processed_at DESC,
        symbol NULLS FIRST, name NULLS FIRST, price_usd NULLS FIRST, market_cap_usd NULLS FIRST, volume_24h NULLS FIRST) AS rn
    FROM price_history WHERE coin_id IS NOT NULL)
  WHERE rn = 1
), days AS (
  SELECT d, lag(d) OVER (ORDER BY d) AS before FROM (SELECT DISTINCT snapshot_date AS d FROM price_history)
), moves AS (
  SELECT n.coin_id, n.d, o.cap, n.price / o.price - 1 AS own
  FROM usable n JOIN days ON n.d = days.d JOIN usable o ON o.coin_id = n.coin_id AND o.d = days.before
  WHERE n.price IS NOT NULL AND o.price IS NOT NULL
), market AS (
  SELECT d, sum(own * cap) / sum(cap) AS market FROM moves WHERE cap IS NOT NULL GROUP BY d
)
SELECT coin_id, count(*) AS n_days, covar_pop(own, market) / nullif(var_pop(market), 0) AS beta,
  covar_pop(own, market) / nullif(sqrt(var_pop(own)) * sqrt(var_pop(market)), 0) AS correlation
FROM moves JOIN market USING (d) GROUP BY coin_id HAVING count(*) >= 2
