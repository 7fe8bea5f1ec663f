-- Each member's latest span: term, effective date, code, group and record id descending,
-- NULL lowest.
SELECT * EXCLUDE (rn)
FROM (SELECT *, row_number() OVER (
        PARTITION BY dw_member_id
        ORDER BY ins_med_term_date DESC NULLS LAST, ins_med_eff_date DESC NULLS LAST,
                 mbr_relationship_code DESC NULLS LAST, ins_emp_group_id DESC NULLS LAST,
                 dw_record_id DESC NULLS LAST) AS rn
      FROM member_spans)
WHERE rn = 1
