-- Per asset: last snapshot, age in whole seconds at 2026-01-01 00:00 and whether under 24 hours.
SELECT coin_id, max(snapshot_ts) AS last_seen,
       CAST(trunc((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max(snapshot_ts))) / 1000000.0) AS BIGINT) AS age_seconds,
       (epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us(max(snapshot_ts))) < 86400000000 AS is_fresh
FROM price_history WHERE coin_id IS NOT NULL GROUP BY coin_id
