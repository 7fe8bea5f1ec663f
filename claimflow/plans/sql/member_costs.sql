-- Medical and pharmacy lines and paid per eligible member.
WITH members AS (SELECT DISTINCT dw_member_id FROM member_spans),
med AS (SELECT dw_member_id, count(*) AS n, coalesce(sum(CAST(rev_paid_amt AS DOUBLE)), 0.0) AS p
        FROM medical_lines GROUP BY 1),
rx AS (SELECT dw_member_id, count(*) AS n, coalesce(sum(CAST(rev_paid_amt AS DOUBLE)), 0.0) AS p
       FROM rx_fills GROUP BY 1)
SELECT m.dw_member_id, coalesce(med.n, 0) AS med_lines, coalesce(med.p, 0.0) AS med_paid,
       coalesce(rx.n, 0) AS rx_lines, coalesce(rx.p, 0.0) AS rx_paid,
       coalesce(med.p, 0.0) + coalesce(rx.p, 0.0) AS total_paid
FROM members m LEFT JOIN med USING (dw_member_id) LEFT JOIN rx USING (dw_member_id)
