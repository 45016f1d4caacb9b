-- Per asset: rows and min/max/sum/mean of volumes that are neither NULL nor NaN.
SELECT coin_id, count(*) AS rows,
       count(volume_24h) FILTER (WHERE NOT isnan(volume_24h)) AS volumes,
       min(volume_24h) FILTER (WHERE NOT isnan(volume_24h)) AS min_volume,
       max(volume_24h) FILTER (WHERE NOT isnan(volume_24h)) AS max_volume,
       sum(volume_24h) FILTER (WHERE NOT isnan(volume_24h)) AS sum_volume,
       avg(volume_24h) FILTER (WHERE NOT isnan(volume_24h)) AS avg_volume
FROM price_history GROUP BY coin_id
