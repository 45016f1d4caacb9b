-- Gaps of a day or more between an asset's fetches, and spans in which more than half of the listed assets had one.
WITH fetches AS (SELECT DISTINCT coin_id, snapshot_ts FROM longlist_history WHERE coin_id IS NOT NULL),
gaps AS (
  SELECT coin_id, snapshot_ts AS f, lead(snapshot_ts) OVER (PARTITION BY coin_id ORDER BY snapshot_ts) AS t
  FROM fetches QUALIFY t - f >= INTERVAL 24 HOURS),
listed AS (SELECT coin_id, min(snapshot_ts) AS f, max(snapshot_ts) AS t FROM fetches GROUP BY coin_id),
moments AS (SELECT f AS moment FROM listed UNION SELECT t FROM listed UNION SELECT f FROM gaps UNION SELECT t FROM gaps),
state AS (
  SELECT moment, lead(moment) OVER (ORDER BY moment) AS next,
    (SELECT count(*) FROM gaps WHERE f <= moment AND moment < t) AS missing,
    (SELECT count(*) FROM listed WHERE f <= moment AND moment < t) AS listed
  FROM moments),
spans AS (SELECT *, sum(CASE WHEN missing * 2 > listed THEN 0 ELSE 1 END) OVER (ORDER BY moment) AS island FROM state)
SELECT 'asset' AS scope, coin_id, f AS missing_from, t AS missing_to, 1 AS assets_missing FROM gaps
UNION ALL
SELECT 'all', NULL, min(moment), max(next), max(missing) FROM spans WHERE missing * 2 > listed GROUP BY island
