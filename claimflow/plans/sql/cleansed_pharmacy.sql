-- Pharmacy fills after member rules and the 12 fill-field defaults.
WITH s1 AS (
  SELECT * REPLACE (coalesce(mbr_dob,
           CASE WHEN lower(mbr_relationship_class) IN ('dependent', 'other') THEN DATE '2006-09-30'
                WHEN lower(mbr_relationship_class) IN ('employee', 'spouse') THEN DATE '1987-09-30'
           END) AS mbr_dob)
  FROM rx_fills),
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
