-- Line gender replaced by the gender of the member's latest span; NULL without one.
WITH latest AS (
  SELECT dw_member_id, mbr_gender
  FROM (SELECT *, row_number() OVER (
          PARTITION BY dw_member_id
          ORDER BY ins_med_term_date DESC NULLS LAST, ins_med_eff_date DESC NULLS LAST,
                   mbr_relationship_code DESC NULLS LAST, ins_emp_group_id DESC NULLS LAST,
                   dw_record_id DESC NULLS LAST) AS rn
        FROM member_spans) WHERE rn = 1)
SELECT m.dw_record_id, m.dw_member_id, l.mbr_gender
FROM medical_lines m LEFT JOIN latest l ON m.dw_member_id = l.dw_member_id
