-- Files that landed (UTC date) after their folder's day.
WITH k AS (
  SELECT file_id, object_key, landed_at,
         make_date(CAST(regexp_extract(object_key, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 1) AS INTEGER),
                   CAST(regexp_extract(object_key, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 2) AS INTEGER),
                   CAST(regexp_extract(object_key, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 3) AS INTEGER)) AS folder_date,
         regexp_extract(regexp_extract(object_key, '([^/]*)$', 1), '(\d{6,})', 1) AS digits
  FROM fetch_files),
t AS (
  SELECT *, CAST(folder_date AS TIMESTAMP)
            + to_microseconds(CAST(((CAST(substr(digits, 1, 2) AS BIGINT) * 60 + CAST(substr(digits, 3, 2) AS BIGINT)) * 60
                                    + CAST(substr(digits, 5, 2) AS BIGINT)) * 1000000
                                   + coalesce(CAST(nullif(rpad(substr(digits, 7, 6), 6, '0'), '000000') AS BIGINT), 0) AS BIGINT)) AS fetch_ts
  FROM k)
SELECT file_id, object_key, folder_date, fetch_ts, landed_at,
       CAST(trunc((epoch_us(landed_at) - epoch_us(fetch_ts)) / 1000000.0) AS BIGINT) AS delay_seconds
FROM t WHERE CAST(landed_at AT TIME ZONE 'UTC' AS DATE) > folder_date
