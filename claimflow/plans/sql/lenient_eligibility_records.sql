-- Every non-blank eligibility record typed; invalid or missing fields are NULL.
WITH split_records AS (
  SELECT *, string_split(value, '^%~') AS f,
         -- A date, optionally with hour and minute, seconds and milliseconds.
         [regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}([^0-9]?([01][0-9]|2[0-3])[^0-9]?[0-5][0-9]([^0-9]?[0-5][0-9])?([^0-9]?[0-9]{3})?)?')
          FOR x IN string_split(value, '^%~')] AS is_date
  FROM feed_records)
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
       CASE WHEN f[10] <> '' AND (f[10] = '' OR (is_date[10] AND TRY_CAST(substr(f[10], 1, 10) AS DATE) IS NOT NULL)) THEN TRY_CAST(substr(f[10], 1, 10) AS DATE) END AS mbr_dob,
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
       CASE WHEN f[24] <> '' AND (f[24] = '' OR (is_date[24] AND TRY_CAST(substr(f[24], 1, 10) AS DATE) IS NOT NULL)) THEN TRY_CAST(substr(f[24], 1, 10) AS DATE) END AS ins_med_eff_date,
       CASE WHEN f[25] <> '' AND (f[25] = '' OR (is_date[25] AND TRY_CAST(substr(f[25], 1, 10) AS DATE) IS NOT NULL)) THEN TRY_CAST(substr(f[25], 1, 10) AS DATE) END AS ins_med_term_date,
       CASE WHEN f[26] <> '' AND (f[26] = '' OR (is_date[26] AND TRY_CAST(substr(f[26], 1, 10) AS DATE) IS NOT NULL)) THEN TRY_CAST(substr(f[26], 1, 10) AS DATE) END AS ins_rx_eff_date,
       CASE WHEN f[27] <> '' AND (f[27] = '' OR (is_date[27] AND TRY_CAST(substr(f[27], 1, 10) AS DATE) IS NOT NULL)) THEN TRY_CAST(substr(f[27], 1, 10) AS DATE) END AS ins_rx_term_date,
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
       CASE WHEN f[38] <> '' AND (f[38] = '' OR (regexp_full_match(f[38], '^[-+]?[0-9]*\.?[0-9]+([eE][-+]?[0-9]+)?$') AND TRY_CAST(f[38] AS DOUBLE) IS NOT NULL)) THEN TRY_CAST(f[38] AS DOUBLE) END AS udf31_eligibility
FROM (SELECT * FROM split_records WHERE feed = 'eligibility')
WHERE NOT regexp_full_match(value, '[ \t\r\n]*')
