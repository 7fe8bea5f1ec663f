-- Accepted raw medical records typed by the medical layout.
WITH split_records AS (
  SELECT *, string_split(value, '^%~') AS f,
         -- A date, optionally with hour and minute, seconds and milliseconds.
         [regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}([^0-9]?([01][0-9]|2[0-3])[^0-9]?[0-5][0-9]([^0-9]?[0-5][0-9])?([^0-9]?[0-9]{3})?)?')
          FOR x IN string_split(value, '^%~')] AS is_date
  FROM feed_records),
checked AS (
  SELECT *, CASE WHEN regexp_full_match(value, '[ \t\r\n]*') THEN 'skipped'
                 WHEN len(f) < 71 THEN 'short'
                 WHEN (f[15] = '' OR (is_date[15] AND TRY_CAST(substr(f[15], 1, 10) AS DATE) IS NOT NULL))
         AND (f[46] = '' OR (regexp_full_match(f[46], '^[-+]?[0-9]+$') AND TRY_CAST(f[46] AS INTEGER) IS NOT NULL))
         AND (f[47] = '' OR (regexp_full_match(f[47], '^[-+]?[0-9]+$') AND TRY_CAST(f[47] AS INTEGER) IS NOT NULL))
         AND (f[48] = '' OR (is_date[48] AND TRY_CAST(substr(f[48], 1, 10) AS DATE) IS NOT NULL))
         AND (f[49] = '' OR (is_date[49] AND TRY_CAST(substr(f[49], 1, 10) AS DATE) IS NOT NULL))
         AND (f[50] = '' OR (is_date[50] AND TRY_CAST(substr(f[50], 1, 10) AS DATE) IS NOT NULL))
         AND (f[51] = '' OR (regexp_full_match(f[51], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[51] AS FLOAT) IS NOT NULL))
         AND (f[52] = '' OR (regexp_full_match(f[52], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[52] AS FLOAT) IS NOT NULL))
         AND (f[53] = '' OR (regexp_full_match(f[53], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[53] AS FLOAT) IS NOT NULL)) THEN 'accepted'
                 ELSE 'invalid' END AS status
  FROM (SELECT * FROM split_records WHERE feed = 'medical'))
SELECT record_id,
       replace(f[1], '"', '') AS dw_record_id,
       replace(f[2], '"', '') AS dw_member_id,
       replace(f[3], '"', '') AS rev_claim_id,
       replace(f[4], '"', '') AS rev_claim_line_id,
       replace(f[5], '"', '') AS rev_claim_type,
       replace(f[6], '"', '') AS ins_plan_type_code,
       replace(f[7], '"', '') AS ins_carrier_id,
       replace(f[8], '"', '') AS ins_carrier_name,
       replace(f[9], '"', '') AS ins_plan_id,
       replace(f[10], '"', '') AS ins_emp_group_id,
       replace(f[11], '"', '') AS ins_emp_group_name,
       replace(f[12], '"', '') AS ins_division_id,
       replace(f[13], '"', '') AS ins_division_name,
       replace(f[14], '"', '') AS mbr_gender,
       CASE WHEN f[15] <> '' THEN TRY_CAST(substr(f[15], 1, 10) AS DATE) END AS mbr_dob,
       replace(f[16], '"', '') AS mbr_relationship_code,
       replace(f[17], '"', '') AS mbr_relationship_desc,
       replace(f[18], '"', '') AS mbr_relationship_class,
       replace(f[19], '"', '') AS prv_service_provider_id,
       replace(f[20], '"', '') AS prv_first_name,
       replace(f[21], '"', '') AS prv_last_name,
       replace(f[22], '"', '') AS prv_in_network_flag,
       replace(f[23], '"', '') AS svc_pos_code,
       replace(f[24], '"', '') AS svc_pos_desc,
       replace(f[25], '"', '') AS svc_diag_1_code,
       replace(f[26], '"', '') AS svc_diag_2_code,
       replace(f[27], '"', '') AS svc_diag_3_code,
       replace(f[28], '"', '') AS svc_diag_4_code,
       replace(f[29], '"', '') AS svc_diag_5_code,
       replace(f[30], '"', '') AS svc_diag_6_code,
       replace(f[31], '"', '') AS svc_diag_7_code,
       replace(f[32], '"', '') AS svc_diag_8_code,
       replace(f[33], '"', '') AS svc_diag_9_code,
       replace(f[34], '"', '') AS svc_diag_1_desc,
       replace(f[35], '"', '') AS svc_procedure_type,
       replace(f[36], '"', '') AS svc_procedure_code,
       replace(f[37], '"', '') AS svc_procedure_desc,
       replace(f[38], '"', '') AS svc_rev_code,
       replace(f[39], '"', '') AS svc_cpt_code,
       replace(f[40], '"', '') AS svc_icd_proc_1_code,
       replace(f[41], '"', '') AS svc_icd_proc_2_code,
       replace(f[42], '"', '') AS svc_drg_code,
       replace(f[43], '"', '') AS svc_hcpcs_code,
       replace(f[44], '"', '') AS svc_benefit_code,
       replace(f[45], '"', '') AS svc_benefit_desc,
       CASE WHEN f[46] <> '' THEN TRY_CAST(f[46] AS INTEGER) END AS svc_service_qty,
       CASE WHEN f[47] <> '' THEN TRY_CAST(f[47] AS INTEGER) END AS svc_ip_days,
       CASE WHEN f[48] <> '' THEN TRY_CAST(substr(f[48], 1, 10) AS DATE) END AS svc_service_frm_date,
       CASE WHEN f[49] <> '' THEN TRY_CAST(substr(f[49], 1, 10) AS DATE) END AS svc_service_to_date,
       CASE WHEN f[50] <> '' THEN TRY_CAST(substr(f[50], 1, 10) AS DATE) END AS rev_paid_date,
       CASE WHEN f[51] <> '' THEN TRY_CAST(f[51] AS FLOAT) END AS rev_billed_amt,
       CASE WHEN f[52] <> '' THEN TRY_CAST(f[52] AS FLOAT) END AS rev_allowed_amt,
       CASE WHEN f[53] <> '' THEN TRY_CAST(f[53] AS FLOAT) END AS rev_paid_amt,
       replace(f[54], '"', '') AS svc_procedure_grouper,
       replace(f[55], '"', '') AS proc1_grouper_desc,
       replace(f[56], '"', '') AS proc1_subgrouper_id,
       replace(f[57], '"', '') AS svc_procedure_sub_grouper,
       replace(f[58], '"', '') AS diag1_grouper_id,
       replace(f[59], '"', '') AS diag1_grouper_desc,
       replace(f[60], '"', '') AS diag1_supergrouper_id,
       replace(f[61], '"', '') AS diag1_supergrouper_desc,
       replace(f[62], '"', '') AS udf16,
       replace(f[63], '"', '') AS udf17,
       replace(f[64], '"', '') AS udf18,
       replace(f[65], '"', '') AS udf19,
       replace(f[66], '"', '') AS udf20,
       replace(f[67], '"', '') AS udf21,
       replace(f[68], '"', '') AS udf22,
       replace(f[69], '"', '') AS udf23,
       replace(f[70], '"', '') AS udf24,
       replace(f[71], '"', '') AS udf25
FROM checked WHERE status = 'accepted'
