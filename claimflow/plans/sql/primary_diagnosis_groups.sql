-- Primary diagnosis grouping, highest seq winning, Ungroupable on a miss.
WITH dim AS (
  SELECT diagnosis_code, coalesce(grouper_id, '') AS gid, coalesce(grouper_desc, '') AS gdesc,
         coalesce(super_grouper_id, '') AS sid, coalesce(super_grouper_desc, '') AS sdesc
  FROM (SELECT *, row_number() OVER (PARTITION BY diagnosis_code
                                     ORDER BY CAST(seq AS DECIMAL(38,0)) DESC) AS rn
        FROM diag_master WHERE diagnosis_code IS NOT NULL AND diagnosis_code <> '')
  WHERE rn = 1)
SELECT m.dw_record_id, m.svc_diag_1_code,
       coalesce(d.gid, 'Ungroupable') AS diag1_grouper_id,
       coalesce(d.gdesc, 'Ungroupable') AS diag1_grouper_desc,
       coalesce(d.sid, 'Ungroupable') AS diag1_supergrouper_id,
       coalesce(d.sdesc, 'Ungroupable') AS diag1_supergrouper_desc
FROM medical_lines m LEFT JOIN dim d ON m.svc_diag_1_code = d.diagnosis_code
