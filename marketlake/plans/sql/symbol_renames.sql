-- Every change of an asset's normalised symbol between fetch times; the latest load run gives the symbol of each.
WITH keys AS (
  SELECT coin_id, snapshot_ts, lower(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS sym
  FROM price_history WHERE coin_id IS NOT NULL AND symbol IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY coin_id, snapshot_ts ORDER BY processed_at DESC, sym DESC) = 1),
s AS (SELECT *, lag(sym) OVER (PARTITION BY coin_id ORDER BY snapshot_ts) AS prev FROM keys)
SELECT coin_id, snapshot_ts AS changed_at, prev AS old_symbol, sym AS new_symbol
FROM s WHERE prev IS NOT NULL AND prev <> sym
