WITH single AS (
    SELECT dw_record_id, COUNT(*) AS copies, ANY_VALUE(rev_paid_amt) AS rev_paid_amt,
           ANY_VALUE(rev_paid_date) AS paid_on,
           ANY_VALUE(struct_pack(m := dw_member_id, c := rev_claim_id, l := rev_claim_line_id)) AS service
    FROM medical_lines GROUP BY dw_record_id
), ranked AS (
    SELECT *, COUNT(*) FILTER (rev_paid_amt > 0) OVER same AS payments,
           COUNT(*) FILTER (rev_paid_amt < 0) OVER same AS reversals,
           ROW_NUMBER() OVER (PARTITION BY service, ABS(rev_paid_amt), SIGN(rev_paid_amt)
                              ORDER BY paid_on NULLS LAST, dw_record_id) AS place
    FROM single WINDOW same AS (PARTITION BY service, ABS(rev_paid_amt))
)
SELECT dw_record_id, copies, rev_paid_amt,
       CASE WHEN rev_paid_amt > 0 AND place <= reversals THEN 'reversed'
            WHEN rev_paid_amt < 0 AND place <= payments THEN 'reversal'
            WHEN rev_paid_amt < 0 THEN 'open_reversal'
            ELSE 'final' END AS status
FROM ranked
