-- Files whose body repeats an earlier file's body byte for byte.
WITH f AS (
  SELECT file_id, object_key,
         first_value(file_id) OVER (PARTITION BY body ORDER BY landed_at, file_id) AS original_file_id
  FROM fetch_files WHERE body <> '' AND body <> '[]')
SELECT file_id, object_key, original_file_id FROM f WHERE file_id <> original_file_id
