-- Every non-blank pharmacy record typed with no format check; empty numbers are 0.
SELECT record_id,
       f[1] AS dw_record_id,
       f[2] AS dw_member_id,
       f[3] AS rev_transaction_num,
       f[4] AS ins_plan_type_code,
       f[5] AS ins_carrier_id,
       f[6] AS ins_carrier_name,
       f[7] AS ins_plan_id,
       f[8] AS ins_emp_group_id,
       f[9] AS ins_emp_group_name,
       f[10] AS ins_division_id,
       f[11] AS ins_division_name,
       f[12] AS mbr_gender,
       f[13] AS mbr_dob,
       f[14] AS mbr_relationship_code,
       f[15] AS mbr_relationship_desc,
       f[16] AS mbr_relationship_class,
       f[17] AS prv_prescriber_id,
       f[18] AS prv_prescriber_first_name,
       f[19] AS svc_written_date,
       f[20] AS svc_service_frm_date,
       f[21] AS rev_paid_date,
       f[22] AS svc_ndc_code,
       f[23] AS svc_ndc_desc,
       f[24] AS svc_rx_class_code,
       f[25] AS svc_rx_class_desc,
       f[26] AS svc_drug_name,
       CASE WHEN f[27] = '' THEN CAST(0 AS DOUBLE) WHEN regexp_full_match(regexp_replace(f[27], '^\s+|\s+$', '', 'g'), '^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[27], '^\s+|\s+$', '', 'g') AS DOUBLE) END AS svc_unit_qty,
       CASE WHEN f[28] = '' THEN CAST(0 AS INTEGER) WHEN regexp_full_match(regexp_replace(f[28], '^\s+|\s+$', '', 'g'), '^[-+]?[0-9]+$') THEN TRY_CAST(regexp_replace(f[28], '^\s+|\s+$', '', 'g') AS INTEGER) END AS svc_days_of_supply,
       f[29] AS svc_generic_flag,
       f[30] AS svc_mail_order_flag,
       CASE WHEN f[31] = '' THEN CAST(0 AS FLOAT) WHEN regexp_full_match(regexp_replace(f[31], '^\s+|\s+$', '', 'g'), '^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[31], '^\s+|\s+$', '', 'g') AS FLOAT) END AS rev_billed_amt,
       CASE WHEN f[32] = '' THEN CAST(0 AS FLOAT) WHEN regexp_full_match(regexp_replace(f[32], '^\s+|\s+$', '', 'g'), '^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[32], '^\s+|\s+$', '', 'g') AS FLOAT) END AS rev_allowed_amt,
       CASE WHEN f[33] = '' THEN CAST(0 AS FLOAT) WHEN regexp_full_match(regexp_replace(f[33], '^\s+|\s+$', '', 'g'), '^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[33], '^\s+|\s+$', '', 'g') AS FLOAT) END AS rev_copay_amt,
       CASE WHEN f[34] = '' THEN CAST(0 AS FLOAT) WHEN regexp_full_match(regexp_replace(f[34], '^\s+|\s+$', '', 'g'), '^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$') THEN TRY_CAST(regexp_replace(f[34], '^\s+|\s+$', '', 'g') AS FLOAT) END AS rev_paid_amt,
       f[35] AS udf16,
       f[36] AS udf17,
       f[37] AS udf18,
       f[38] AS udf19,
       f[39] AS udf20,
       f[40] AS udf21,
       f[41] AS udf22,
       f[42] AS udf23,
       f[43] AS udf24,
       f[44] AS udf25
FROM (SELECT *, string_split(value, '^%~') AS f FROM feed_records WHERE feed = 'pharmacy')
WHERE NOT regexp_full_match(value, '[ \t\r\n]*')
