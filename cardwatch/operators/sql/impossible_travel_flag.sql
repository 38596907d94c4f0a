WITH t AS (
  SELECT trans_num, cc_num, trans_date_trans_time, upper(trim(state)) AS state, ingested_at
  FROM card_txn WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL
),
p AS (
  SELECT *,
         lag(state) OVER w AS previous_state,
         lag(trans_date_trans_time) OVER w AS prev_time
  FROM t
  WINDOW w AS (PARTITION BY cc_num ORDER BY trans_date_trans_time, trans_num ASC NULLS FIRST, state ASC NULLS FIRST, ingested_at)
)
SELECT trans_num, cc_num, trans_date_trans_time, state, previous_state,
       CAST(floor((epoch_us(trans_date_trans_time) - epoch_us(prev_time)) / 1000000.0) AS BIGINT) AS gap_seconds,
       CASE WHEN state <> '' AND previous_state <> '' AND state <> previous_state
                 AND (epoch_us(trans_date_trans_time) - epoch_us(prev_time)) / 1000000.0 < 3600 THEN 1 ELSE 0 END AS travel_flag
FROM p
