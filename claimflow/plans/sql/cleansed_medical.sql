-- Medical lines after member rules and the 26 claim-field defaults.
WITH s1 AS (
  SELECT * REPLACE (coalesce(mbr_dob,
           CASE WHEN lower(mbr_relationship_class) IN ('dependent', 'other') THEN DATE '2006-09-30'
                WHEN lower(mbr_relationship_class) IN ('employee', 'spouse') THEN DATE '1987-09-30'
           END) AS mbr_dob)
  FROM medical_lines),
s2 AS (
  SELECT *, CASE WHEN mbr_dob IS NULL OR mbr_dob > DATE '2014-09-30' THEN NULL
                 ELSE 2014 - year(mbr_dob) - CASE WHEN month(mbr_dob) > 9
                   OR (month(mbr_dob) = 9 AND day(mbr_dob) > 30) THEN 1 ELSE 0 END END AS _age
  FROM s1),
s3 AS (
  SELECT * EXCLUDE (_age) REPLACE (
           CASE WHEN mbr_relationship_code IS NOT NULL AND mbr_relationship_code <> ''
                  THEN mbr_relationship_code
                WHEN _age > 26 THEN 'E' WHEN _age IS NOT NULL THEN 'D' ELSE '' END
             AS mbr_relationship_code)
  FROM s2)
SELECT * REPLACE (
  CASE WHEN upper(mbr_relationship_code) = 'D' THEN 'Dependent'
       WHEN upper(mbr_relationship_code) IN ('E', 'S') THEN 'Employee'
       ELSE mbr_relationship_code END AS mbr_relationship_desc,
  coalesce(nullif(mbr_gender, ''), 'U') AS mbr_gender,
  coalesce(nullif(svc_diag_1_code, ''), 'BK') AS svc_diag_1_code,
  coalesce(nullif(svc_procedure_code, ''), 'BK') AS svc_procedure_code,
  coalesce(nullif(svc_procedure_type, ''), 'BK') AS svc_procedure_type,
  coalesce(nullif(prv_service_provider_id, ''), 'BK') AS prv_service_provider_id,
  coalesce(nullif(svc_diag_1_desc, ''), 'BLANK') AS svc_diag_1_desc,
  coalesce(nullif(svc_procedure_desc, ''), 'BLANK') AS svc_procedure_desc,
  coalesce(nullif(prv_first_name, ''), 'BLANK') AS prv_first_name,
  coalesce(nullif(svc_procedure_grouper, ''), 'Ungroupable') AS svc_procedure_grouper,
  coalesce(nullif(proc1_grouper_desc, ''), 'Ungroupable') AS proc1_grouper_desc,
  coalesce(nullif(proc1_subgrouper_id, ''), 'Ungroupable') AS proc1_subgrouper_id,
  coalesce(nullif(svc_procedure_sub_grouper, ''), 'Ungroupable') AS svc_procedure_sub_grouper,
  coalesce(nullif(diag1_grouper_id, ''), 'Ungroupable') AS diag1_grouper_id,
  coalesce(nullif(diag1_grouper_desc, ''), 'Ungroupable') AS diag1_grouper_desc,
  coalesce(nullif(diag1_supergrouper_id, ''), 'Ungroupable') AS diag1_supergrouper_id,
  coalesce(nullif(diag1_supergrouper_desc, ''), 'Ungroupable') AS diag1_supergrouper_desc,
  coalesce(nullif(prv_in_network_flag, ''), 'U') AS prv_in_network_flag,
  coalesce(nullif(svc_pos_code, ''), '99') AS svc_pos_code,
  coalesce(nullif(svc_pos_desc, ''), 'Other') AS svc_pos_desc,
  coalesce(nullif(svc_benefit_code, ''), 'Unknown') AS svc_benefit_code,
  coalesce(nullif(svc_benefit_desc, ''), 'Unknown') AS svc_benefit_desc,
  coalesce(nullif(rev_claim_type, ''), 'UB04') AS rev_claim_type,
  coalesce(rev_paid_date, DATE '2099-12-31') AS rev_paid_date,
  coalesce(svc_service_frm_date, DATE '2099-12-31') AS svc_service_frm_date,
  coalesce(rev_paid_amt, CAST(0 AS FLOAT)) AS rev_paid_amt,
  coalesce(svc_service_qty, 0) AS svc_service_qty,
  coalesce(svc_ip_days, 0) AS svc_ip_days)
FROM s3
