-- Rows occurring more than once, identical in every column, with their copies.
SELECT dw_record_id, rev_claim_id, rev_claim_line_id, copies
FROM (SELECT *, count(*) AS copies FROM medical_lines GROUP BY ALL)
WHERE copies >= 2
