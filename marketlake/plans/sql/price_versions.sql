-- Each asset's daily close as known over time; NULL sorts lowest and NaN highest.
WITH runs AS (
  SELECT DISTINCT coin_id, snapshot_date, processed_at FROM price_history WHERE coin_id IS NOT NULL),
known AS (
  SELECT r.coin_id, r.snapshot_date, r.processed_at, p.snapshot_ts, p.price_usd, p.market_cap_usd
  FROM runs r JOIN price_history p
    ON p.coin_id = r.coin_id AND p.snapshot_date = r.snapshot_date AND p.processed_at <= r.processed_at
  QUALIFY row_number() OVER (PARTITION BY r.coin_id, r.snapshot_date, r.processed_at
    ORDER BY p.snapshot_ts DESC, p.processed_at DESC, p.price_usd DESC NULLS LAST, p.market_cap_usd DESC NULLS LAST) = 1),
changes AS (
  SELECT * FROM known
  WINDOW w AS (PARTITION BY coin_id, snapshot_date ORDER BY processed_at)
  QUALIFY row_number() OVER w = 1 OR snapshot_ts IS DISTINCT FROM lag(snapshot_ts) OVER w
    OR price_usd IS DISTINCT FROM lag(price_usd) OVER w OR market_cap_usd IS DISTINCT FROM lag(market_cap_usd) OVER w)
SELECT coin_id, snapshot_date, processed_at AS known_from,
  lead(processed_at) OVER (PARTITION BY coin_id, snapshot_date ORDER BY processed_at) AS known_to,
  snapshot_ts, price_usd, market_cap_usd
FROM changes
