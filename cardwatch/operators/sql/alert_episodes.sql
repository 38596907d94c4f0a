WITH
-- include: _flagged_ctes
,
a AS (
  SELECT cc_num, trans_date_trans_time AS ts, epoch_us(trans_date_trans_time) AS us, amt, is_fraud
  FROM flagged
  WHERE greatest(amount_spike_flag, max_amount_flag, category_flag, state_flag, velocity_flag) = 1
    AND trans_date_trans_time IS NOT NULL
),
s AS (
  SELECT *, CASE WHEN lag(us) OVER (PARTITION BY cc_num ORDER BY us) IS NULL
                   OR us - lag(us) OVER (PARTITION BY cc_num ORDER BY us) > 3600000000 THEN 1 ELSE 0 END AS is_start
  FROM a
),
e AS (
  SELECT *, sum(is_start) OVER (PARTITION BY cc_num ORDER BY us ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep
  FROM s
)
SELECT cc_num, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS alert_count,
       CAST(sum(amt) AS DECIMAL(28, 2)) AS total_amt,
       CAST(sum(CASE WHEN is_fraud = 1 THEN 1 ELSE 0 END) AS BIGINT) AS fraud_count
FROM e GROUP BY cc_num, ep
