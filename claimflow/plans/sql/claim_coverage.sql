-- The latest span that covered each line's member on the service date.
WITH line AS (
  SELECT DISTINCT dw_record_id, dw_member_id, svc_service_frm_date, ins_emp_group_id, ins_plan_id
  FROM medical_lines),
ranked AS (
  SELECT l.dw_record_id, s.dw_record_id AS span_record_id, s.ins_emp_group_id, s.ins_plan_id,
         s.ins_emp_group_id IS DISTINCT FROM l.ins_emp_group_id
           OR s.ins_plan_id IS DISTINCT FROM l.ins_plan_id AS differs,
         row_number() OVER (
           PARTITION BY l.dw_record_id
           ORDER BY s.ins_med_term_date DESC NULLS LAST, s.ins_med_eff_date DESC NULLS LAST,
                    s.mbr_relationship_code DESC NULLS LAST, s.ins_emp_group_id DESC NULLS LAST,
                    s.dw_record_id DESC NULLS LAST) AS place
  FROM line l LEFT JOIN member_spans s
    ON s.dw_member_id = l.dw_member_id
   AND l.svc_service_frm_date BETWEEN s.ins_med_eff_date AND s.ins_med_term_date)
SELECT dw_record_id, span_record_id, ins_emp_group_id, ins_plan_id,
       CASE WHEN span_record_id IS NOT NULL THEN differs END AS reassigned
FROM ranked WHERE place = 1
