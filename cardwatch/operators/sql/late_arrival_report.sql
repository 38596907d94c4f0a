WITH t AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS arrival_date,
         trans_date_trans_time IS NULL AS no_time,
         epoch_us(ingested_at) - epoch_us(trans_date_trans_time) AS delay
  FROM card_txn
)
SELECT arrival_date, count(*) AS total_rows,
       CAST(count(*) FILTER (WHERE no_time) AS BIGINT) AS no_time_rows,
       CAST(count(*) FILTER (WHERE delay > 3600000000) AS BIGINT) AS late_1h_rows,
       CAST(count(*) FILTER (WHERE delay > 86400000000) AS BIGINT) AS late_1d_rows,
       CAST(count(*) FILTER (WHERE delay > 604800000000) AS BIGINT) AS late_7d_rows,
       CAST(floor(max(delay) / 1000000.0) AS BIGINT) AS max_delay_seconds
FROM t GROUP BY arrival_date
