-- Every day of every line, then runs of neighbouring days.
WITH care AS (
    SELECT DISTINCT dw_record_id, dw_member_id, rev_claim_id, rev_paid_amt,
           svc_service_frm_date AS first_day,
           GREATEST(svc_service_frm_date, COALESCE(svc_service_to_date, svc_service_frm_date)) AS last_day
    FROM medical_lines
    WHERE UPPER(rev_claim_type) = 'UB04' AND svc_pos_code = '21' AND svc_service_frm_date IS NOT NULL
), days AS (
    SELECT DISTINCT dw_member_id,
           CAST(UNNEST(GENERATE_SERIES(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS day
    FROM care
), runs AS (
    SELECT dw_member_id, day,
           day - CAST(ROW_NUMBER() OVER (PARTITION BY dw_member_id ORDER BY day) AS INTEGER) AS run
    FROM days
), stays AS (
    SELECT dw_member_id, MIN(day) AS admit_date, MAX(day) AS discharge_date
    FROM runs GROUP BY dw_member_id, run
), spaced AS (
    SELECT *, CAST(LEAD(admit_date) OVER (PARTITION BY dw_member_id ORDER BY admit_date)
                   - discharge_date AS INTEGER) AS days_to_next
    FROM stays
)
SELECT s.dw_member_id, admit_date, discharge_date, COUNT(DISTINCT rev_claim_id) AS claims,
       COALESCE(SUM(CAST(rev_paid_amt AS DOUBLE)), 0) AS paid, days_to_next,
       COALESCE(days_to_next <= 30, FALSE) AS readmitted
FROM spaced s JOIN care c ON c.dw_member_id = s.dw_member_id
                         AND c.first_day BETWEEN admit_date AND discharge_date
GROUP BY ALL
