-- All nine diagnosis slots grouped.
WITH dim AS (
  SELECT diagnosis_code, coalesce(grouper_id, '') AS gid, coalesce(grouper_desc, '') AS gdesc,
         coalesce(super_grouper_id, '') AS sid, coalesce(super_grouper_desc, '') AS sdesc
  FROM (SELECT *, row_number() OVER (PARTITION BY diagnosis_code
                                     ORDER BY CAST(seq AS DECIMAL(38,0)) DESC) AS rn
        FROM diag_master WHERE diagnosis_code IS NOT NULL AND diagnosis_code <> '')
  WHERE rn = 1)
SELECT m.* REPLACE (
         coalesce(d1.gid, 'Ungroupable') AS diag1_grouper_id,
         coalesce(d1.gdesc, 'Ungroupable') AS diag1_grouper_desc,
         coalesce(d1.sid, 'Ungroupable') AS diag1_supergrouper_id,
         coalesce(d1.sdesc, 'Ungroupable') AS diag1_supergrouper_desc),
       coalesce(d2.gid, 'Ungroupable') AS diag2_grouper_id,
       coalesce(d2.gdesc, 'Ungroupable') AS diag2_grouper_desc,
       coalesce(d2.sid, 'Ungroupable') AS diag2_supergrouper_id,
       coalesce(d2.sdesc, 'Ungroupable') AS diag2_supergrouper_desc,
       coalesce(d3.gid, 'Ungroupable') AS diag3_grouper_id,
       coalesce(d3.gdesc, 'Ungroupable') AS diag3_grouper_desc,
       coalesce(d3.sid, 'Ungroupable') AS diag3_supergrouper_id,
       coalesce(d3.sdesc, 'Ungroupable') AS diag3_supergrouper_desc,
       coalesce(d4.gid, 'Ungroupable') AS diag4_grouper_id,
       coalesce(d4.gdesc, 'Ungroupable') AS diag4_grouper_desc,
       coalesce(d4.sid, 'Ungroupable') AS diag4_supergrouper_id,
       coalesce(d4.sdesc, 'Ungroupable') AS diag4_supergrouper_desc,
       coalesce(d5.gid, 'Ungroupable') AS diag5_grouper_id,
       coalesce(d5.gdesc, 'Ungroupable') AS diag5_grouper_desc,
       coalesce(d5.sid, 'Ungroupable') AS diag5_supergrouper_id,
       coalesce(d5.sdesc, 'Ungroupable') AS diag5_supergrouper_desc,
       coalesce(d6.gid, 'Ungroupable') AS diag6_grouper_id,
       coalesce(d6.gdesc, 'Ungroupable') AS diag6_grouper_desc,
       coalesce(d6.sid, 'Ungroupable') AS diag6_supergrouper_id,
       coalesce(d6.sdesc, 'Ungroupable') AS diag6_supergrouper_desc,
       coalesce(d7.gid, 'Ungroupable') AS diag7_grouper_id,
       coalesce(d7.gdesc, 'Ungroupable') AS diag7_grouper_desc,
       coalesce(d7.sid, 'Ungroupable') AS diag7_supergrouper_id,
       coalesce(d7.sdesc, 'Ungroupable') AS diag7_supergrouper_desc,
       coalesce(d8.gid, 'Ungroupable') AS diag8_grouper_id,
       coalesce(d8.gdesc, 'Ungroupable') AS diag8_grouper_desc,
       coalesce(d8.sid, 'Ungroupable') AS diag8_supergrouper_id,
       coalesce(d8.sdesc, 'Ungroupable') AS diag8_supergrouper_desc,
       coalesce(d9.gid, 'Ungroupable') AS diag9_grouper_id,
       coalesce(d9.gdesc, 'Ungroupable') AS diag9_grouper_desc,
       coalesce(d9.sid, 'Ungroupable') AS diag9_supergrouper_id,
       coalesce(d9.sdesc, 'Ungroupable') AS diag9_supergrouper_desc
FROM medical_lines m
LEFT JOIN dim d1 ON m.svc_diag_1_code = d1.diagnosis_code
LEFT JOIN dim d2 ON m.svc_diag_2_code = d2.diagnosis_code
LEFT JOIN dim d3 ON m.svc_diag_3_code = d3.diagnosis_code
LEFT JOIN dim d4 ON m.svc_diag_4_code = d4.diagnosis_code
LEFT JOIN dim d5 ON m.svc_diag_5_code = d5.diagnosis_code
LEFT JOIN dim d6 ON m.svc_diag_6_code = d6.diagnosis_code
LEFT JOIN dim d7 ON m.svc_diag_7_code = d7.diagnosis_code
LEFT JOIN dim d8 ON m.svc_diag_8_code = d8.diagnosis_code
LEFT JOIN dim d9 ON m.svc_diag_9_code = d9.diagnosis_code
