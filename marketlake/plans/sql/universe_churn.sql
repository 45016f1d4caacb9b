-- Assets entering or leaving the top-100 universe since the previous snapshot date.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY coin_id, snapshot_date ORDER BY snapshot_ts DESC, processed_at DESC, symbol ASC NULLS FIRST, name ASC NULLS FIRST, price_usd ASC NULLS FIRST, market_cap_usd ASC NULLS FIRST, volume_24h ASC NULLS FIRST) AS rn
    FROM price_history WHERE coin_id IS NOT NULL) WHERE rn = 1),
u AS (
  SELECT snapshot_date, coin_id FROM (
    SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap_usd DESC NULLS LAST, coin_id) AS rank
    FROM latest) WHERE rank <= 100),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
      FROM (SELECT DISTINCT snapshot_date FROM price_history)),
cur AS (SELECT d.snapshot_date, d.previous_date, u.coin_id FROM d JOIN u ON u.snapshot_date = d.snapshot_date WHERE d.previous_date IS NOT NULL),
prv AS (SELECT d.snapshot_date, d.previous_date, u.coin_id FROM d JOIN u ON u.snapshot_date = d.previous_date)
SELECT snapshot_date, coin_id, 'entered' AS change, previous_date FROM cur
WHERE NOT EXISTS (SELECT 1 FROM prv WHERE prv.snapshot_date = cur.snapshot_date AND prv.coin_id = cur.coin_id)
UNION ALL
SELECT snapshot_date, coin_id, 'left' AS change, previous_date FROM prv
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.snapshot_date = prv.snapshot_date AND cur.coin_id = prv.coin_id)
