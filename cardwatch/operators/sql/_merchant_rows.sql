m AS (
  SELECT *, nullif(replace(lower(trim(merchant)), 'ß', 'ss'), '') AS mkey FROM card_txn
)
