WITH
-- include: _flagged_ctes
,
ff AS (
  SELECT cc_num, min(trans_date_trans_time) AS first_fraud_at
  FROM flagged WHERE is_fraud = 1 AND trans_date_trans_time IS NOT NULL GROUP BY cc_num
),
fa AS (
  SELECT ff.cc_num, ff.first_fraud_at,
         min(f.trans_date_trans_time) FILTER (
           WHERE greatest(f.amount_spike_flag, f.max_amount_flag, f.category_flag, f.state_flag, f.velocity_flag) = 1
             AND f.trans_date_trans_time >= ff.first_fraud_at) AS first_alert_at
  FROM ff JOIN flagged f ON f.cc_num = ff.cc_num
  GROUP BY ff.cc_num, ff.first_fraud_at
)
SELECT fa.cc_num, fa.first_fraud_at, fa.first_alert_at,
       CAST(floor((epoch_us(fa.first_alert_at) - epoch_us(fa.first_fraud_at)) / 1000000.0) AS BIGINT) AS detection_delay_seconds,
       (SELECT count(*) FROM flagged f
         WHERE f.cc_num = fa.cc_num AND f.is_fraud = 1 AND f.trans_date_trans_time IS NOT NULL
           AND (fa.first_alert_at IS NULL OR f.trans_date_trans_time < fa.first_alert_at)) AS fraud_rows_before_alert
FROM fa
