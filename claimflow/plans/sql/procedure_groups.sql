-- The seven procedure slots grouped by code and code type.
WITH dim AS (
  SELECT code, code_type, coalesce(grouper_id, '') AS gid, coalesce(grouper_desc, '') AS gdesc,
         coalesce(sub_grouper_id, '') AS sid, coalesce(sub_grouper_desc, '') AS sdesc
  FROM (SELECT *, row_number() OVER (PARTITION BY code, code_type
                                     ORDER BY CAST(seq AS DECIMAL(38,0)) DESC) AS rn
        FROM proc_master WHERE code IS NOT NULL AND code <> '')
  WHERE rn = 1)
SELECT m.* REPLACE (
         coalesce(p1.gid, 'Ungroupable') AS svc_procedure_grouper,
         coalesce(p1.gdesc, 'Ungroupable') AS proc1_grouper_desc,
         coalesce(p1.sid, 'Ungroupable') AS proc1_subgrouper_id,
         coalesce(p1.sdesc, 'Ungroupable') AS svc_procedure_sub_grouper),
       coalesce(p2.gid, 'Ungroupable') AS proc2_grouper_id,
       coalesce(p2.gdesc, 'Ungroupable') AS proc2_grouper_desc,
       coalesce(p2.sid, 'Ungroupable') AS proc2_subgrouper_id,
       coalesce(p2.sdesc, 'Ungroupable') AS proc2_subgrouper_desc,
       coalesce(p3.gid, 'Ungroupable') AS proc3_grouper_id,
       coalesce(p3.gdesc, 'Ungroupable') AS proc3_grouper_desc,
       coalesce(p3.sid, 'Ungroupable') AS proc3_subgrouper_id,
       coalesce(p3.sdesc, 'Ungroupable') AS proc3_subgrouper_desc,
       coalesce(p4.gid, 'Ungroupable') AS proc4_grouper_id,
       coalesce(p4.gdesc, 'Ungroupable') AS proc4_grouper_desc,
       coalesce(p4.sid, 'Ungroupable') AS proc4_subgrouper_id,
       coalesce(p4.sdesc, 'Ungroupable') AS proc4_subgrouper_desc,
       coalesce(p5.gid, 'Ungroupable') AS proc5_grouper_id,
       coalesce(p5.gdesc, 'Ungroupable') AS proc5_grouper_desc,
       coalesce(p5.sid, 'Ungroupable') AS proc5_subgrouper_id,
       coalesce(p5.sdesc, 'Ungroupable') AS proc5_subgrouper_desc,
       coalesce(p6.gid, 'Ungroupable') AS proc6_grouper_id,
       coalesce(p6.gdesc, 'Ungroupable') AS proc6_grouper_desc,
       coalesce(p6.sid, 'Ungroupable') AS proc6_subgrouper_id,
       coalesce(p6.sdesc, 'Ungroupable') AS proc6_subgrouper_desc,
       coalesce(p7.gid, 'Ungroupable') AS proc7_grouper_id,
       coalesce(p7.gdesc, 'Ungroupable') AS proc7_grouper_desc,
       coalesce(p7.sid, 'Ungroupable') AS proc7_subgrouper_id,
       coalesce(p7.sdesc, 'Ungroupable') AS proc7_subgrouper_desc
FROM medical_lines m
LEFT JOIN dim p1 ON m.svc_procedure_code = p1.code AND m.svc_procedure_type = p1.code_type
LEFT JOIN dim p2 ON m.svc_rev_code = p2.code AND 'Rev Code' = p2.code_type
LEFT JOIN dim p3 ON m.svc_cpt_code = p3.code AND 'CPT4' = p3.code_type
LEFT JOIN dim p4 ON m.svc_icd_proc_1_code = p4.code AND 'ICD9' = p4.code_type
LEFT JOIN dim p5 ON m.svc_icd_proc_2_code = p5.code AND 'ICD9' = p5.code_type
LEFT JOIN dim p6 ON m.svc_drg_code = p6.code AND 'DRG 27' = p6.code_type
LEFT JOIN dim p7 ON m.svc_hcpcs_code = p7.code AND 'HCPCS' = p7.code_type
