-- include: _checked_rows
,
clean AS (
  SELECT trans_num, cc_num, trans_date_trans_time, amt, category, merchant, state, is_fraud, ingested_at FROM (
    SELECT *, row_number() OVER (
             PARTITION BY trans_num
             ORDER BY ingested_at DESC, cc_num ASC NULLS FIRST, trans_date_trans_time ASC NULLS FIRST,
                      amt ASC NULLS FIRST, category ASC NULLS FIRST, merchant ASC NULLS FIRST,
                      state ASC NULLS FIRST, is_fraud ASC NULLS FIRST) AS rn
    FROM (
      SELECT trans_num, cc_num, trans_date_trans_time, amt, code AS category, trim(merchant) AS merchant,
             CASE WHEN regexp_full_match(upper(trim(state)), '[A-Z]{2}') THEN upper(trim(state)) END AS state,
             is_fraud, ingested_at
      FROM checked WHERE reason IS NULL))
  WHERE rn = 1
)
