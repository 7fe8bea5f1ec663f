-- Coverage start moved back one year; 29 February becomes the 28th.
SELECT dw_record_id, ins_med_eff_date,
       CAST(ins_med_eff_date - INTERVAL 1 YEAR AS DATE) AS lookback_start
FROM member_spans
