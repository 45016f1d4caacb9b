-- Normalised symbols used by two or more assets.
WITH s AS (
  SELECT DISTINCT lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, coin_id
  FROM price_history WHERE coin_id IS NOT NULL AND symbol IS NOT NULL)
SELECT symbol, count(*) AS n_assets, list_sort(list(coin_id)) AS coin_ids
FROM s GROUP BY symbol HAVING count(*) >= 2
