-- Paid over billed, rounded to 4 decimals half away from zero; NULL for 0 or NULL.
SELECT dw_record_id,
       round(CAST(rev_paid_amt AS DOUBLE) / nullif(CAST(rev_billed_amt AS DOUBLE), 0) * 1.0, 4)
         AS paid_ratio
FROM medical_lines
