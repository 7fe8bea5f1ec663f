-- Row counts of the four written master tables.
WITH rows AS (
  SELECT CAST(seq AS DECIMAL(38,0)) AS s, diagnosis_code, coalesce(grouper_id, '') AS gid,
         coalesce(super_grouper_id, '') AS sid
  FROM diag_master WHERE diagnosis_code IS NOT NULL AND diagnosis_code <> '')
SELECT 'diagnosis_dimension' AS output, count(DISTINCT diagnosis_code) AS rows FROM rows
UNION ALL
SELECT 'procedure_dimension', count(*) FROM (SELECT DISTINCT code, code_type FROM proc_master
                                            WHERE code IS NOT NULL AND code <> '')
UNION ALL
SELECT 'grouper_dictionary', count(DISTINCT gid) FROM rows WHERE gid <> ''
UNION ALL
SELECT 'super_grouper_dictionary', count(DISTINCT sid) FROM rows WHERE sid <> ''
