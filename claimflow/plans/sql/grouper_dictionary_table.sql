-- Each grouper and super-grouper id with the description of its lowest-seq row.
WITH rows AS (
  SELECT CAST(seq AS DECIMAL(38,0)) AS s, coalesce(grouper_id, '') AS gid,
         CASE WHEN coalesce(grouper_desc, '') = '' THEN coalesce(super_grouper_desc, '')
              ELSE grouper_desc END AS gdesc,
         coalesce(super_grouper_id, '') AS sid, coalesce(super_grouper_desc, '') AS sdesc
  FROM diag_master WHERE diagnosis_code IS NOT NULL AND diagnosis_code <> '')
SELECT 'grouper' AS kind, gid AS id, arg_min(gdesc, s) AS description
FROM rows WHERE gid <> '' GROUP BY gid
UNION ALL
SELECT 'super_grouper', sid, arg_min(sdesc, s) FROM rows WHERE sid <> '' GROUP BY sid
