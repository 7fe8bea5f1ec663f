-- Eligibility rules: member rules, class from the code, default coverage dates.
WITH s1 AS (
  SELECT * REPLACE (coalesce(mbr_dob,
           CASE WHEN lower(mbr_relationship_class) IN ('dependent', 'other') THEN DATE '2006-09-30'
                WHEN lower(mbr_relationship_class) IN ('employee', 'spouse') THEN DATE '1987-09-30'
           END) AS mbr_dob)
  FROM member_spans),
s2 AS (
  SELECT *, CASE WHEN mbr_dob IS NULL OR mbr_dob > DATE '2014-09-30' THEN NULL
                 ELSE 2014 - year(mbr_dob) - CASE WHEN month(mbr_dob) > 9
                   OR (month(mbr_dob) = 9 AND day(mbr_dob) > 30) THEN 1 ELSE 0 END END AS age
  FROM s1),
s3 AS (
  SELECT * EXCLUDE (age) REPLACE (
           CASE WHEN mbr_relationship_code IS NOT NULL AND mbr_relationship_code <> ''
                  THEN mbr_relationship_code
                WHEN age > 26 THEN 'E' WHEN age IS NOT NULL THEN 'D' ELSE '' END
             AS mbr_relationship_code)
  FROM s2),
s4 AS (
  SELECT *, CASE WHEN upper(mbr_relationship_code) = 'D' THEN 'Dependent'
                 WHEN upper(mbr_relationship_code) IN ('E', 'S') THEN 'Employee'
                 ELSE mbr_relationship_code END AS _desc
  FROM s3)
SELECT * EXCLUDE (_desc) REPLACE (
         _desc AS mbr_relationship_desc, _desc AS mbr_relationship_class,
         CASE WHEN mbr_gender IS NULL OR mbr_gender = '' THEN 'U' ELSE mbr_gender END AS mbr_gender,
         coalesce(ins_med_eff_date, DATE '2099-12-31') AS ins_med_eff_date,
         coalesce(ins_med_term_date, DATE '2099-12-31') AS ins_med_term_date)
FROM s4
