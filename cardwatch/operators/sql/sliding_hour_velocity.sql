WITH t AS (
  SELECT trans_num, cc_num, trans_date_trans_time, epoch_us(trans_date_trans_time) AS us
  FROM card_txn WHERE cc_num IS NOT NULL AND trans_date_trans_time IS NOT NULL
),
c AS (
  SELECT *, count(*) OVER (PARTITION BY cc_num ORDER BY us RANGE BETWEEN 3599000000 PRECEDING AND CURRENT ROW) AS rows_in_last_hour
  FROM t
)
SELECT trans_num, cc_num, trans_date_trans_time, rows_in_last_hour,
       CASE WHEN rows_in_last_hour > 3 THEN 1 ELSE 0 END AS sliding_velocity_flag
FROM c
