-- Member timeline: latest span (3), every span (2), fills (1) and medical lines (0).
WITH ids AS (
  SELECT dw_member_id, row_number() OVER (ORDER BY dw_member_id) AS int_member_id
  FROM (SELECT DISTINCT dw_member_id FROM member_spans)),
spans AS (SELECT s.*, i.int_member_id FROM member_spans s LEFT JOIN ids i USING (dw_member_id)),
latest AS (
  SELECT * EXCLUDE (rn)
  FROM (SELECT *, row_number() OVER (
          PARTITION BY dw_member_id
          ORDER BY ins_med_term_date DESC NULLS LAST, ins_med_eff_date DESC NULLS LAST,
                   mbr_relationship_code DESC NULLS LAST, ins_emp_group_id DESC NULLS LAST,
                   dw_record_id DESC NULLS LAST) AS rn
        FROM spans)
  WHERE rn = 1)
SELECT CAST(dw_member_id AS VARCHAR) AS dw_member_id,
       CAST(ins_emp_group_id AS VARCHAR) AS ins_emp_group_id,
       CAST(ins_emp_group_name AS VARCHAR) AS ins_emp_group_name,
       CAST(ins_division_id AS VARCHAR) AS ins_division_id,
       CAST(ins_division_name AS VARCHAR) AS ins_division_name,
       CAST(ins_carrier_id AS VARCHAR) AS ins_carrier_id,
       CAST(ins_carrier_name AS VARCHAR) AS ins_carrier_name,
       CAST(ins_plan_id AS VARCHAR) AS ins_plan_id,
       CAST(ins_plan_type_code AS VARCHAR) AS ins_plan_type_code,
       CAST(udf16 AS VARCHAR) AS udf16,
       CAST(udf17 AS VARCHAR) AS udf17,
       CAST(udf18 AS VARCHAR) AS udf18,
       CAST(udf19 AS VARCHAR) AS udf19,
       CAST(udf20 AS VARCHAR) AS udf20,
       CAST(udf21 AS VARCHAR) AS udf21,
       CAST(udf22 AS VARCHAR) AS udf22,
       CAST(udf23 AS VARCHAR) AS udf23,
       CAST(udf24 AS VARCHAR) AS udf24,
       CAST(udf25 AS VARCHAR) AS udf25,
       CAST(mbr_dob AS DATE) AS mbr_dob,
       CAST(ins_med_eff_date AS DATE) AS ins_med_eff_date,
       CAST(ins_med_term_date AS DATE) AS ins_med_term_date,
       CAST(mbr_gender AS VARCHAR) AS mbr_gender,
       CAST(mbr_relationship_code AS VARCHAR) AS mbr_relationship_code,
       CAST(mbr_relationship_desc AS VARCHAR) AS mbr_relationship_desc,
       CAST(mbr_current_status AS VARCHAR) AS mbr_current_status,
       CAST(mbr_id AS VARCHAR) AS mbr_id,
       CAST(mbr_first_name AS VARCHAR) AS mbr_first_name,
       CAST(mbr_middle_name AS VARCHAR) AS mbr_middle_name,
       CAST(mbr_last_name AS VARCHAR) AS mbr_last_name,
       CAST(int_member_id AS BIGINT) AS int_member_id,
       CAST(NULL AS DATE) AS svc_service_frm_date,
       CAST(NULL AS DATE) AS svc_service_to_date,
       CAST(NULL AS DATE) AS rev_paid_date,
       CAST(NULL AS VARCHAR) AS rev_claim_id,
       CAST(NULL AS VARCHAR) AS rev_claim_line_id,
       CAST(NULL AS VARCHAR) AS prv_service_provider_id,
       CAST(NULL AS VARCHAR) AS svc_cpt_code,
       CAST(NULL AS VARCHAR) AS svc_pos_code,
       CAST(NULL AS VARCHAR) AS svc_drg_code,
       CAST(NULL AS VARCHAR) AS svc_rev_code,
       CAST(NULL AS VARCHAR) AS svc_procedure_code,
       CAST(NULL AS VARCHAR) AS svc_hcpcs_code,
       CAST(NULL AS VARCHAR) AS svc_icd_proc_1_code,
       CAST(NULL AS VARCHAR) AS svc_diag_1_code,
       CAST(NULL AS VARCHAR) AS svc_diag_2_code,
       CAST(NULL AS VARCHAR) AS svc_diag_3_code,
       CAST(NULL AS VARCHAR) AS svc_diag_4_code,
       CAST(NULL AS VARCHAR) AS svc_diag_5_code,
       CAST(NULL AS VARCHAR) AS svc_diag_6_code,
       CAST(NULL AS VARCHAR) AS svc_diag_7_code,
       CAST(NULL AS VARCHAR) AS svc_diag_8_code,
       CAST(NULL AS VARCHAR) AS svc_diag_9_code,
       CAST(NULL AS FLOAT) AS rev_billed_amt,
       CAST(NULL AS FLOAT) AS rev_paid_amt,
       CAST(NULL AS FLOAT) AS rev_allowed_amt,
       CAST(NULL AS DATE) AS rx_svc_filled_date,
       CAST(NULL AS VARCHAR) AS rev_transaction_num,
       CAST(NULL AS VARCHAR) AS svc_ndc_code,
       CAST(NULL AS INTEGER) AS svc_days_of_supply,
       CAST(NULL AS VARCHAR) AS prv_prescriber_id,
       CAST(NULL AS DOUBLE) AS svc_unit_qty,
       CAST(3 AS INTEGER) AS inputTypeFlag,
       CAST(ins_med_term_date AS DATE) AS sortDate
FROM latest
UNION ALL
SELECT CAST(dw_member_id AS VARCHAR) AS dw_member_id,
       CAST(ins_emp_group_id AS VARCHAR) AS ins_emp_group_id,
       CAST(ins_emp_group_name AS VARCHAR) AS ins_emp_group_name,
       CAST(ins_division_id AS VARCHAR) AS ins_division_id,
       CAST(ins_division_name AS VARCHAR) AS ins_division_name,
       CAST(ins_carrier_id AS VARCHAR) AS ins_carrier_id,
       CAST(ins_carrier_name AS VARCHAR) AS ins_carrier_name,
       CAST(ins_plan_id AS VARCHAR) AS ins_plan_id,
       CAST(ins_plan_type_code AS VARCHAR) AS ins_plan_type_code,
       CAST(udf16 AS VARCHAR) AS udf16,
       CAST(udf17 AS VARCHAR) AS udf17,
       CAST(udf18 AS VARCHAR) AS udf18,
       CAST(udf19 AS VARCHAR) AS udf19,
       CAST(udf20 AS VARCHAR) AS udf20,
       CAST(udf21 AS VARCHAR) AS udf21,
       CAST(udf22 AS VARCHAR) AS udf22,
       CAST(udf23 AS VARCHAR) AS udf23,
       CAST(udf24 AS VARCHAR) AS udf24,
       CAST(udf25 AS VARCHAR) AS udf25,
       CAST(mbr_dob AS DATE) AS mbr_dob,
       CAST(ins_med_eff_date AS DATE) AS ins_med_eff_date,
       CAST(ins_med_term_date AS DATE) AS ins_med_term_date,
       CAST(mbr_gender AS VARCHAR) AS mbr_gender,
       CAST(mbr_relationship_code AS VARCHAR) AS mbr_relationship_code,
       CAST(mbr_relationship_desc AS VARCHAR) AS mbr_relationship_desc,
       CAST(mbr_current_status AS VARCHAR) AS mbr_current_status,
       CAST(mbr_id AS VARCHAR) AS mbr_id,
       CAST(mbr_first_name AS VARCHAR) AS mbr_first_name,
       CAST(mbr_middle_name AS VARCHAR) AS mbr_middle_name,
       CAST(mbr_last_name AS VARCHAR) AS mbr_last_name,
       CAST(int_member_id AS BIGINT) AS int_member_id,
       CAST(NULL AS DATE) AS svc_service_frm_date,
       CAST(NULL AS DATE) AS svc_service_to_date,
       CAST(NULL AS DATE) AS rev_paid_date,
       CAST(NULL AS VARCHAR) AS rev_claim_id,
       CAST(NULL AS VARCHAR) AS rev_claim_line_id,
       CAST(NULL AS VARCHAR) AS prv_service_provider_id,
       CAST(NULL AS VARCHAR) AS svc_cpt_code,
       CAST(NULL AS VARCHAR) AS svc_pos_code,
       CAST(NULL AS VARCHAR) AS svc_drg_code,
       CAST(NULL AS VARCHAR) AS svc_rev_code,
       CAST(NULL AS VARCHAR) AS svc_procedure_code,
       CAST(NULL AS VARCHAR) AS svc_hcpcs_code,
       CAST(NULL AS VARCHAR) AS svc_icd_proc_1_code,
       CAST(NULL AS VARCHAR) AS svc_diag_1_code,
       CAST(NULL AS VARCHAR) AS svc_diag_2_code,
       CAST(NULL AS VARCHAR) AS svc_diag_3_code,
       CAST(NULL AS VARCHAR) AS svc_diag_4_code,
       CAST(NULL AS VARCHAR) AS svc_diag_5_code,
       CAST(NULL AS VARCHAR) AS svc_diag_6_code,
       CAST(NULL AS VARCHAR) AS svc_diag_7_code,
       CAST(NULL AS VARCHAR) AS svc_diag_8_code,
       CAST(NULL AS VARCHAR) AS svc_diag_9_code,
       CAST(NULL AS FLOAT) AS rev_billed_amt,
       CAST(NULL AS FLOAT) AS rev_paid_amt,
       CAST(NULL AS FLOAT) AS rev_allowed_amt,
       CAST(NULL AS DATE) AS rx_svc_filled_date,
       CAST(NULL AS VARCHAR) AS rev_transaction_num,
       CAST(NULL AS VARCHAR) AS svc_ndc_code,
       CAST(NULL AS INTEGER) AS svc_days_of_supply,
       CAST(NULL AS VARCHAR) AS prv_prescriber_id,
       CAST(NULL AS DOUBLE) AS svc_unit_qty,
       CAST(2 AS INTEGER) AS inputTypeFlag,
       CAST(ins_med_term_date AS DATE) AS sortDate
FROM spans
UNION ALL
SELECT CAST(dw_member_id AS VARCHAR) AS dw_member_id,
       CAST(ins_emp_group_id AS VARCHAR) AS ins_emp_group_id,
       CAST(ins_emp_group_name AS VARCHAR) AS ins_emp_group_name,
       CAST(ins_division_id AS VARCHAR) AS ins_division_id,
       CAST(ins_division_name AS VARCHAR) AS ins_division_name,
       CAST(ins_carrier_id AS VARCHAR) AS ins_carrier_id,
       CAST(ins_carrier_name AS VARCHAR) AS ins_carrier_name,
       CAST(ins_plan_id AS VARCHAR) AS ins_plan_id,
       CAST(ins_plan_type_code AS VARCHAR) AS ins_plan_type_code,
       CAST(udf16 AS VARCHAR) AS udf16,
       CAST(udf17 AS VARCHAR) AS udf17,
       CAST(udf18 AS VARCHAR) AS udf18,
       CAST(udf19 AS VARCHAR) AS udf19,
       CAST(udf20 AS VARCHAR) AS udf20,
       CAST(udf21 AS VARCHAR) AS udf21,
       CAST(udf22 AS VARCHAR) AS udf22,
       CAST(udf23 AS VARCHAR) AS udf23,
       CAST(udf24 AS VARCHAR) AS udf24,
       CAST(udf25 AS VARCHAR) AS udf25,
       CAST(NULL AS DATE) AS mbr_dob,
       CAST(NULL AS DATE) AS ins_med_eff_date,
       CAST(NULL AS DATE) AS ins_med_term_date,
       CAST(NULL AS VARCHAR) AS mbr_gender,
       CAST(NULL AS VARCHAR) AS mbr_relationship_code,
       CAST(NULL AS VARCHAR) AS mbr_relationship_desc,
       CAST(NULL AS VARCHAR) AS mbr_current_status,
       CAST(NULL AS VARCHAR) AS mbr_id,
       CAST(NULL AS VARCHAR) AS mbr_first_name,
       CAST(NULL AS VARCHAR) AS mbr_middle_name,
       CAST(NULL AS VARCHAR) AS mbr_last_name,
       CAST(NULL AS BIGINT) AS int_member_id,
       CAST(NULL AS DATE) AS svc_service_frm_date,
       CAST(NULL AS DATE) AS svc_service_to_date,
       CAST(NULL AS DATE) AS rev_paid_date,
       CAST(NULL AS VARCHAR) AS rev_claim_id,
       CAST(NULL AS VARCHAR) AS rev_claim_line_id,
       CAST(NULL AS VARCHAR) AS prv_service_provider_id,
       CAST(NULL AS VARCHAR) AS svc_cpt_code,
       CAST(NULL AS VARCHAR) AS svc_pos_code,
       CAST(NULL AS VARCHAR) AS svc_drg_code,
       CAST(NULL AS VARCHAR) AS svc_rev_code,
       CAST(NULL AS VARCHAR) AS svc_procedure_code,
       CAST(NULL AS VARCHAR) AS svc_hcpcs_code,
       CAST(NULL AS VARCHAR) AS svc_icd_proc_1_code,
       CAST(NULL AS VARCHAR) AS svc_diag_1_code,
       CAST(NULL AS VARCHAR) AS svc_diag_2_code,
       CAST(NULL AS VARCHAR) AS svc_diag_3_code,
       CAST(NULL AS VARCHAR) AS svc_diag_4_code,
       CAST(NULL AS VARCHAR) AS svc_diag_5_code,
       CAST(NULL AS VARCHAR) AS svc_diag_6_code,
       CAST(NULL AS VARCHAR) AS svc_diag_7_code,
       CAST(NULL AS VARCHAR) AS svc_diag_8_code,
       CAST(NULL AS VARCHAR) AS svc_diag_9_code,
       CAST(rev_billed_amt AS FLOAT) AS rev_billed_amt,
       CAST(rev_paid_amt AS FLOAT) AS rev_paid_amt,
       CAST(rev_allowed_amt AS FLOAT) AS rev_allowed_amt,
       CAST(svc_service_frm_date AS DATE) AS rx_svc_filled_date,
       CAST(rev_transaction_num AS VARCHAR) AS rev_transaction_num,
       CAST(svc_ndc_code AS VARCHAR) AS svc_ndc_code,
       CAST(svc_days_of_supply AS INTEGER) AS svc_days_of_supply,
       CAST(prv_prescriber_id AS VARCHAR) AS prv_prescriber_id,
       CAST(svc_unit_qty AS DOUBLE) AS svc_unit_qty,
       CAST(1 AS INTEGER) AS inputTypeFlag,
       CAST(svc_service_frm_date AS DATE) AS sortDate
FROM rx_fills
UNION ALL
SELECT CAST(dw_member_id AS VARCHAR) AS dw_member_id,
       CAST(ins_emp_group_id AS VARCHAR) AS ins_emp_group_id,
       CAST(ins_emp_group_name AS VARCHAR) AS ins_emp_group_name,
       CAST(ins_division_id AS VARCHAR) AS ins_division_id,
       CAST(ins_division_name AS VARCHAR) AS ins_division_name,
       CAST(ins_carrier_id AS VARCHAR) AS ins_carrier_id,
       CAST(ins_carrier_name AS VARCHAR) AS ins_carrier_name,
       CAST(ins_plan_id AS VARCHAR) AS ins_plan_id,
       CAST(ins_plan_type_code AS VARCHAR) AS ins_plan_type_code,
       CAST(udf16 AS VARCHAR) AS udf16,
       CAST(udf17 AS VARCHAR) AS udf17,
       CAST(udf18 AS VARCHAR) AS udf18,
       CAST(udf19 AS VARCHAR) AS udf19,
       CAST(udf20 AS VARCHAR) AS udf20,
       CAST(udf21 AS VARCHAR) AS udf21,
       CAST(udf22 AS VARCHAR) AS udf22,
       CAST(udf23 AS VARCHAR) AS udf23,
       CAST(udf24 AS VARCHAR) AS udf24,
       CAST(udf25 AS VARCHAR) AS udf25,
       CAST(NULL AS DATE) AS mbr_dob,
       CAST(NULL AS DATE) AS ins_med_eff_date,
       CAST(NULL AS DATE) AS ins_med_term_date,
       CAST(NULL AS VARCHAR) AS mbr_gender,
       CAST(NULL AS VARCHAR) AS mbr_relationship_code,
       CAST(NULL AS VARCHAR) AS mbr_relationship_desc,
       CAST(NULL AS VARCHAR) AS mbr_current_status,
       CAST(NULL AS VARCHAR) AS mbr_id,
       CAST(NULL AS VARCHAR) AS mbr_first_name,
       CAST(NULL AS VARCHAR) AS mbr_middle_name,
       CAST(NULL AS VARCHAR) AS mbr_last_name,
       CAST(NULL AS BIGINT) AS int_member_id,
       CAST(svc_service_frm_date AS DATE) AS svc_service_frm_date,
       CAST(svc_service_to_date AS DATE) AS svc_service_to_date,
       CAST(rev_paid_date AS DATE) AS rev_paid_date,
       CAST(rev_claim_id AS VARCHAR) AS rev_claim_id,
       CAST(rev_claim_line_id AS VARCHAR) AS rev_claim_line_id,
       CAST(prv_service_provider_id AS VARCHAR) AS prv_service_provider_id,
       CAST(svc_cpt_code AS VARCHAR) AS svc_cpt_code,
       CAST(svc_pos_code AS VARCHAR) AS svc_pos_code,
       CAST(svc_drg_code AS VARCHAR) AS svc_drg_code,
       CAST(svc_rev_code AS VARCHAR) AS svc_rev_code,
       CAST(svc_procedure_code AS VARCHAR) AS svc_procedure_code,
       CAST(svc_hcpcs_code AS VARCHAR) AS svc_hcpcs_code,
       CAST(svc_icd_proc_1_code AS VARCHAR) AS svc_icd_proc_1_code,
       CAST(svc_diag_1_code AS VARCHAR) AS svc_diag_1_code,
       CAST(svc_diag_2_code AS VARCHAR) AS svc_diag_2_code,
       CAST(svc_diag_3_code AS VARCHAR) AS svc_diag_3_code,
       CAST(svc_diag_4_code AS VARCHAR) AS svc_diag_4_code,
       CAST(svc_diag_5_code AS VARCHAR) AS svc_diag_5_code,
       CAST(svc_diag_6_code AS VARCHAR) AS svc_diag_6_code,
       CAST(svc_diag_7_code AS VARCHAR) AS svc_diag_7_code,
       CAST(svc_diag_8_code AS VARCHAR) AS svc_diag_8_code,
       CAST(svc_diag_9_code AS VARCHAR) AS svc_diag_9_code,
       CAST(rev_billed_amt AS FLOAT) AS rev_billed_amt,
       CAST(rev_paid_amt AS FLOAT) AS rev_paid_amt,
       CAST(rev_allowed_amt AS FLOAT) AS rev_allowed_amt,
       CAST(NULL AS DATE) AS rx_svc_filled_date,
       CAST(NULL AS VARCHAR) AS rev_transaction_num,
       CAST(NULL AS VARCHAR) AS svc_ndc_code,
       CAST(NULL AS INTEGER) AS svc_days_of_supply,
       CAST(NULL AS VARCHAR) AS prv_prescriber_id,
       CAST(NULL AS DOUBLE) AS svc_unit_qty,
       CAST(0 AS INTEGER) AS inputTypeFlag,
       CAST(svc_service_frm_date AS DATE) AS sortDate
FROM medical_lines
