cb_ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY case_id
           ORDER BY updated_at DESC,
                    CASE status WHEN 'confirmed_fraud' THEN 0 WHEN 'rejected' THEN 1
                                WHEN 'withdrawn' THEN 2 WHEN 'opened' THEN 3 ELSE 4 END,
                    trans_num ASC NULLS FIRST) AS rn,
         count(*) OVER (PARTITION BY case_id) AS records
  FROM chargeback
),
cases AS (
  SELECT case_id, trans_num, cc_num, filed_at, updated_at, status, upper(reason_code) AS reason_code,
         disputed_amt, records, status <> 'opened' AS decided
  FROM cb_ranked WHERE rn = 1
),
confirmed AS (
  SELECT DISTINCT trans_num FROM cases WHERE status = 'confirmed_fraud' AND trans_num IS NOT NULL
)
