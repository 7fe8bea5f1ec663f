-- Raw pharmacy records of known members, typed and cleansed, with their member id.
WITH split_records AS (
  SELECT *, string_split(value, '^%~') AS f,
         -- A date, optionally with hour and minute, seconds and milliseconds.
         [regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}([^0-9]?([01][0-9]|2[0-3])[^0-9]?[0-5][0-9]([^0-9]?[0-5][0-9])?([^0-9]?[0-9]{3})?)?')
          FOR x IN string_split(value, '^%~')] AS is_date
  FROM feed_records),
c_eligibility AS (
  SELECT *, CASE WHEN regexp_full_match(value, '[ \t\r\n]*') THEN 'skipped'
                 WHEN len(f) < 38 THEN 'short'
                 WHEN (f[10] = '' OR (is_date[10] AND TRY_CAST(substr(f[10], 1, 10) AS DATE) IS NOT NULL))
         AND (f[24] = '' OR (is_date[24] AND TRY_CAST(substr(f[24], 1, 10) AS DATE) IS NOT NULL))
         AND (f[25] = '' OR (is_date[25] AND TRY_CAST(substr(f[25], 1, 10) AS DATE) IS NOT NULL))
         AND (f[26] = '' OR (is_date[26] AND TRY_CAST(substr(f[26], 1, 10) AS DATE) IS NOT NULL))
         AND (f[27] = '' OR (is_date[27] AND TRY_CAST(substr(f[27], 1, 10) AS DATE) IS NOT NULL))
         AND (f[38] = '' OR (regexp_full_match(f[38], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[38] AS DOUBLE) IS NOT NULL)) THEN 'accepted'
                 ELSE 'invalid' END AS status
  FROM (SELECT * FROM split_records WHERE feed = 'eligibility')),
c_pharmacy AS (
  SELECT *, CASE WHEN regexp_full_match(value, '[ \t\r\n]*') THEN 'skipped'
                 WHEN len(f) < 44 THEN 'short'
                 WHEN (f[13] = '' OR (is_date[13] AND TRY_CAST(substr(f[13], 1, 10) AS DATE) IS NOT NULL))
         AND (f[19] = '' OR (is_date[19] AND TRY_CAST(substr(f[19], 1, 10) AS DATE) IS NOT NULL))
         AND (f[20] = '' OR (is_date[20] AND TRY_CAST(substr(f[20], 1, 10) AS DATE) IS NOT NULL))
         AND (f[21] = '' OR (is_date[21] AND TRY_CAST(substr(f[21], 1, 10) AS DATE) IS NOT NULL))
         AND (f[27] = '' OR (regexp_full_match(f[27], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[27] AS DOUBLE) IS NOT NULL))
         AND (f[28] = '' OR (regexp_full_match(f[28], '^[-+]?[0-9]+$') AND TRY_CAST(f[28] AS INTEGER) IS NOT NULL))
         AND (f[31] = '' OR (regexp_full_match(f[31], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[31] AS FLOAT) IS NOT NULL))
         AND (f[32] = '' OR (regexp_full_match(f[32], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[32] AS FLOAT) IS NOT NULL))
         AND (f[33] = '' OR (regexp_full_match(f[33], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[33] AS FLOAT) IS NOT NULL))
         AND (f[34] = '' OR (regexp_full_match(f[34], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[34] AS FLOAT) IS NOT NULL)) THEN 'accepted'
                 ELSE 'invalid' END AS status
  FROM (SELECT * FROM split_records WHERE feed = 'pharmacy')),
typed_elig AS (
  SELECT record_id,
         replace(f[1], '"', '') AS dw_record_id,
         replace(f[2], '"', '') AS dw_member_id,
         replace(f[3], '"', '') AS mbr_id,
         replace(f[4], '"', '') AS employee_id,
         replace(f[5], '"', '') AS mbr_first_name,
         replace(f[6], '"', '') AS mbr_middle_name,
         replace(f[7], '"', '') AS mbr_last_name,
         replace(f[8], '"', '') AS mbr_current_status,
         replace(f[9], '"', '') AS mbr_gender,
         CASE WHEN f[10] <> '' THEN TRY_CAST(substr(f[10], 1, 10) AS DATE) END AS mbr_dob,
         replace(f[11], '"', '') AS mbr_state,
         replace(f[12], '"', '') AS mbr_zip,
         replace(f[13], '"', '') AS mbr_relationship_code,
         replace(f[14], '"', '') AS mbr_relationship_desc,
         replace(f[15], '"', '') AS mbr_relationship_class,
         replace(f[16], '"', '') AS ins_plan_type_code,
         replace(f[17], '"', '') AS ins_carrier_id,
         replace(f[18], '"', '') AS ins_carrier_name,
         replace(f[19], '"', '') AS ins_plan_id,
         replace(f[20], '"', '') AS ins_emp_group_id,
         replace(f[21], '"', '') AS ins_emp_group_name,
         replace(f[22], '"', '') AS ins_division_id,
         replace(f[23], '"', '') AS ins_division_name,
         CASE WHEN f[24] <> '' THEN TRY_CAST(substr(f[24], 1, 10) AS DATE) END AS ins_med_eff_date,
         CASE WHEN f[25] <> '' THEN TRY_CAST(substr(f[25], 1, 10) AS DATE) END AS ins_med_term_date,
         CASE WHEN f[26] <> '' THEN TRY_CAST(substr(f[26], 1, 10) AS DATE) END AS ins_rx_eff_date,
         CASE WHEN f[27] <> '' THEN TRY_CAST(substr(f[27], 1, 10) AS DATE) END AS ins_rx_term_date,
         replace(f[28], '"', '') AS udf16,
         replace(f[29], '"', '') AS udf17,
         replace(f[30], '"', '') AS udf18,
         replace(f[31], '"', '') AS udf19,
         replace(f[32], '"', '') AS udf20,
         replace(f[33], '"', '') AS udf21,
         replace(f[34], '"', '') AS udf22,
         replace(f[35], '"', '') AS udf23,
         replace(f[36], '"', '') AS udf24,
         replace(f[37], '"', '') AS udf25,
         CASE WHEN f[38] <> '' THEN TRY_CAST(f[38] AS DOUBLE) END AS udf31_eligibility
  FROM c_eligibility WHERE status = 'accepted'),
typed_rx AS (
  SELECT record_id,
         replace(f[1], '"', '') AS dw_record_id,
         replace(f[2], '"', '') AS dw_member_id,
         replace(f[3], '"', '') AS rev_transaction_num,
         replace(f[4], '"', '') AS ins_plan_type_code,
         replace(f[5], '"', '') AS ins_carrier_id,
         replace(f[6], '"', '') AS ins_carrier_name,
         replace(f[7], '"', '') AS ins_plan_id,
         replace(f[8], '"', '') AS ins_emp_group_id,
         replace(f[9], '"', '') AS ins_emp_group_name,
         replace(f[10], '"', '') AS ins_division_id,
         replace(f[11], '"', '') AS ins_division_name,
         replace(f[12], '"', '') AS mbr_gender,
         CASE WHEN f[13] <> '' THEN TRY_CAST(substr(f[13], 1, 10) AS DATE) END AS mbr_dob,
         replace(f[14], '"', '') AS mbr_relationship_code,
         replace(f[15], '"', '') AS mbr_relationship_desc,
         replace(f[16], '"', '') AS mbr_relationship_class,
         replace(f[17], '"', '') AS prv_prescriber_id,
         replace(f[18], '"', '') AS prv_prescriber_first_name,
         CASE WHEN f[19] <> '' THEN TRY_CAST(substr(f[19], 1, 10) AS DATE) END AS svc_written_date,
         CASE WHEN f[20] <> '' THEN TRY_CAST(substr(f[20], 1, 10) AS DATE) END AS svc_service_frm_date,
         CASE WHEN f[21] <> '' THEN TRY_CAST(substr(f[21], 1, 10) AS DATE) END AS rev_paid_date,
         replace(f[22], '"', '') AS svc_ndc_code,
         replace(f[23], '"', '') AS svc_ndc_desc,
         replace(f[24], '"', '') AS svc_rx_class_code,
         replace(f[25], '"', '') AS svc_rx_class_desc,
         replace(f[26], '"', '') AS svc_drug_name,
         CASE WHEN f[27] <> '' THEN TRY_CAST(f[27] AS DOUBLE) END AS svc_unit_qty,
         CASE WHEN f[28] <> '' THEN TRY_CAST(f[28] AS INTEGER) END AS svc_days_of_supply,
         replace(f[29], '"', '') AS svc_generic_flag,
         replace(f[30], '"', '') AS svc_mail_order_flag,
         CASE WHEN f[31] <> '' THEN TRY_CAST(f[31] AS FLOAT) END AS rev_billed_amt,
         CASE WHEN f[32] <> '' THEN TRY_CAST(f[32] AS FLOAT) END AS rev_allowed_amt,
         CASE WHEN f[33] <> '' THEN TRY_CAST(f[33] AS FLOAT) END AS rev_copay_amt,
         CASE WHEN f[34] <> '' THEN TRY_CAST(f[34] AS FLOAT) END AS rev_paid_amt,
         replace(f[35], '"', '') AS udf16,
         replace(f[36], '"', '') AS udf17,
         replace(f[37], '"', '') AS udf18,
         replace(f[38], '"', '') AS udf19,
         replace(f[39], '"', '') AS udf20,
         replace(f[40], '"', '') AS udf21,
         replace(f[41], '"', '') AS udf22,
         replace(f[42], '"', '') AS udf23,
         replace(f[43], '"', '') AS udf24,
         replace(f[44], '"', '') AS udf25
  FROM c_pharmacy WHERE status = 'accepted'),
ids AS (
  SELECT dw_member_id, row_number() OVER (ORDER BY dw_member_id) AS int_member_id
  FROM (SELECT DISTINCT dw_member_id FROM typed_elig WHERE dw_member_id IS NOT NULL)),
known_rx AS (SELECT t.*, i.int_member_id FROM typed_rx t JOIN ids i USING (dw_member_id)),
s1 AS (
  SELECT * REPLACE (coalesce(mbr_dob,
           CASE WHEN lower(mbr_relationship_class) IN ('dependent', 'other') THEN DATE '2006-09-30'
                WHEN lower(mbr_relationship_class) IN ('employee', 'spouse') THEN DATE '1987-09-30'
           END) AS mbr_dob)
  FROM known_rx),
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
  coalesce(nullif(svc_ndc_code, ''), 'BK') AS svc_ndc_code,
  coalesce(nullif(prv_prescriber_id, ''), 'BK') AS prv_prescriber_id,
  coalesce(nullif(svc_ndc_desc, ''), 'BLANK') AS svc_ndc_desc,
  coalesce(nullif(prv_prescriber_first_name, ''), 'BLANK') AS prv_prescriber_first_name,
  coalesce(nullif(svc_drug_name, ''), 'BLANK') AS svc_drug_name,
  coalesce(nullif(svc_rx_class_desc, ''), 'Ungroupable') AS svc_rx_class_desc,
  coalesce(nullif(svc_rx_class_code, ''), 'U') AS svc_rx_class_code,
  coalesce(rev_paid_date, DATE '2099-12-31') AS rev_paid_date,
  coalesce(svc_service_frm_date, DATE '2099-12-31') AS svc_service_frm_date,
  coalesce(rev_paid_amt, CAST(0 AS FLOAT)) AS rev_paid_amt,
  coalesce(svc_days_of_supply, 0) AS svc_days_of_supply,
  coalesce(rev_copay_amt, CAST(0 AS FLOAT)) AS rev_copay_amt)
FROM s3
