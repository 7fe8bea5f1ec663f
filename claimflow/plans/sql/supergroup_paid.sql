-- Lines, members and paid per primary-diagnosis super-group for claims of enrolled members.
WITH dim AS (
  SELECT diagnosis_code, coalesce(super_grouper_desc, '') AS sgd
  FROM (SELECT *, row_number() OVER (PARTITION BY diagnosis_code
                                     ORDER BY CAST(seq AS DECIMAL(38,0)) DESC) AS rn
        FROM diag_master WHERE diagnosis_code IS NOT NULL AND diagnosis_code <> '')
  WHERE rn = 1),
known AS (
  SELECT dw_member_id,
         CASE WHEN svc_diag_1_code IS NULL OR svc_diag_1_code = '' THEN 'BK'
              ELSE svc_diag_1_code END AS code,
         coalesce(rev_paid_amt, 0) AS paid
  FROM medical_lines
  WHERE dw_member_id IN (SELECT dw_member_id FROM member_spans))
SELECT coalesce(d.sgd, 'Ungroupable') AS diag1_supergrouper_desc,
       count(*) AS claim_lines,
       count(DISTINCT k.dw_member_id) AS members,
       sum(CAST(k.paid AS DOUBLE)) AS paid
FROM known k LEFT JOIN dim d ON k.code = d.diagnosis_code
GROUP BY 1
