-- Per load-day partition: rows, late rows, load runs, repeated (coin_id, snapshot_ts) rows.
SELECT make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER)) AS partition_date,
       count(*) AS rows,
       count(*) FILTER (WHERE snapshot_date <> make_date(CAST(year AS INTEGER), CAST(month AS INTEGER), CAST(day AS INTEGER))) AS late_rows,
       count(DISTINCT processed_at) AS load_runs,
       count(*) - count(DISTINCT {'c': coin_id, 't': snapshot_ts}) AS repeated_rows
FROM price_history GROUP BY year, month, day
