-- Each span as one comma-joined line, NULL as empty, dates yyyy-MM-dd, text untouched.
SELECT concat_ws(',', coalesce(CAST(dw_record_id AS VARCHAR), ''),
                 coalesce(CAST(dw_member_id AS VARCHAR), ''),
                 coalesce(CAST(mbr_id AS VARCHAR), ''),
                 coalesce(CAST(employee_id AS VARCHAR), ''),
                 coalesce(CAST(mbr_first_name AS VARCHAR), ''),
                 coalesce(CAST(mbr_middle_name AS VARCHAR), ''),
                 coalesce(CAST(mbr_last_name AS VARCHAR), ''),
                 coalesce(CAST(mbr_current_status AS VARCHAR), ''),
                 coalesce(CAST(mbr_gender AS VARCHAR), ''),
                 coalesce(CAST(mbr_dob AS VARCHAR), ''),
                 coalesce(CAST(mbr_state AS VARCHAR), ''),
                 coalesce(CAST(mbr_zip AS VARCHAR), ''),
                 coalesce(CAST(mbr_relationship_code AS VARCHAR), ''),
                 coalesce(CAST(mbr_relationship_desc AS VARCHAR), ''),
                 coalesce(CAST(mbr_relationship_class AS VARCHAR), ''),
                 coalesce(CAST(ins_plan_type_code AS VARCHAR), ''),
                 coalesce(CAST(ins_carrier_id AS VARCHAR), ''),
                 coalesce(CAST(ins_carrier_name AS VARCHAR), ''),
                 coalesce(CAST(ins_plan_id AS VARCHAR), ''),
                 coalesce(CAST(ins_emp_group_id AS VARCHAR), ''),
                 coalesce(CAST(ins_emp_group_name AS VARCHAR), ''),
                 coalesce(CAST(ins_division_id AS VARCHAR), ''),
                 coalesce(CAST(ins_division_name AS VARCHAR), ''),
                 coalesce(CAST(ins_med_eff_date AS VARCHAR), ''),
                 coalesce(CAST(ins_med_term_date AS VARCHAR), ''),
                 coalesce(CAST(ins_rx_eff_date AS VARCHAR), ''),
                 coalesce(CAST(ins_rx_term_date AS VARCHAR), ''),
                 coalesce(CAST(udf16 AS VARCHAR), ''),
                 coalesce(CAST(udf17 AS VARCHAR), ''),
                 coalesce(CAST(udf18 AS VARCHAR), ''),
                 coalesce(CAST(udf19 AS VARCHAR), ''),
                 coalesce(CAST(udf20 AS VARCHAR), ''),
                 coalesce(CAST(udf21 AS VARCHAR), ''),
                 coalesce(CAST(udf22 AS VARCHAR), ''),
                 coalesce(CAST(udf23 AS VARCHAR), ''),
                 coalesce(CAST(udf24 AS VARCHAR), ''),
                 coalesce(CAST(udf25 AS VARCHAR), ''),
                 coalesce(CAST(udf31_eligibility AS VARCHAR), '')) AS value
FROM member_spans
