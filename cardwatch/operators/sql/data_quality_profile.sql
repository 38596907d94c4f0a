WITH t AS (
  SELECT c.*, s.category AS code
  FROM card_txn c LEFT JOIN (SELECT DISTINCT category FROM spend_category) s ON c.category = s.category
),
cells AS (
  SELECT 'trans_num' AS column_name, CAST(trans_num AS VARCHAR) AS value,
         trans_num IS NOT NULL AND NOT regexp_full_match(trans_num, '[0-9a-f]{32}') AS bad FROM t
  UNION ALL SELECT 'cc_num', CAST(cc_num AS VARCHAR), cc_num <= 0 FROM t
  UNION ALL SELECT 'trans_date_trans_time', CAST(epoch_us(trans_date_trans_time) AS VARCHAR),
         CAST(timezone('UTC', trans_date_trans_time) AS DATE) NOT BETWEEN DATE '2023-01-01' AND DATE '2024-06-30' FROM t
  UNION ALL SELECT 'amt', CAST(amt AS VARCHAR), amt < 0 FROM t
  UNION ALL SELECT 'category', category, category IS NOT NULL AND code IS NULL FROM t
  UNION ALL SELECT 'merchant', merchant, regexp_matches(merchant, '^\s|\s$') FROM t
  UNION ALL SELECT 'state', state, NOT regexp_full_match(state, '[A-Z]{2}') FROM t
  UNION ALL SELECT 'is_fraud', CAST(is_fraud AS VARCHAR), is_fraud NOT IN (0, 1) FROM t
  UNION ALL SELECT 'ingested_at', CAST(epoch_us(ingested_at) AS VARCHAR), ingested_at < trans_date_trans_time FROM t
)
SELECT column_name,
       CAST(count(*) FILTER (WHERE value IS NULL) AS BIGINT) AS null_count,
       CAST(count(DISTINCT value) AS BIGINT) AS distinct_count,
       CAST(count(*) FILTER (WHERE value IS NOT NULL AND bad) AS BIGINT) AS bad_count
FROM cells GROUP BY column_name
