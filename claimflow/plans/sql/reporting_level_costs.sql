-- Members, claims and paid amounts at every level of the reporting hierarchy.
WITH claims AS (
  SELECT DISTINCT 'med' AS kind, dw_record_id, dw_member_id, ins_plan_type_code, ins_carrier_id,
         ins_emp_group_id, ins_division_id, CAST(rev_paid_amt AS DOUBLE) AS paid
  FROM medical_lines
  UNION ALL
  SELECT DISTINCT 'rx', dw_record_id, dw_member_id, ins_plan_type_code, ins_carrier_id,
         ins_emp_group_id, ins_division_id, CAST(rev_paid_amt AS DOUBLE)
  FROM rx_fills)
SELECT CAST(4 - bit_count(CAST(grouping(ins_plan_type_code, ins_carrier_id, ins_emp_group_id,
                                        ins_division_id) AS INT)) AS INT) AS level,
       ins_plan_type_code, ins_carrier_id, ins_emp_group_id, ins_division_id,
       count(DISTINCT dw_member_id) AS members,
       count(*) FILTER (kind = 'med') AS med_lines,
       coalesce(sum(paid) FILTER (kind = 'med'), 0.0) AS med_paid,
       count(*) FILTER (kind = 'rx') AS rx_lines,
       coalesce(sum(paid) FILTER (kind = 'rx'), 0.0) AS rx_paid
FROM claims
GROUP BY ROLLUP (ins_plan_type_code, ins_carrier_id, ins_emp_group_id, ins_division_id)
