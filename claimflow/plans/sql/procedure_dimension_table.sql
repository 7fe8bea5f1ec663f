-- One row per (code, code type), highest numeric seq winning, empty sub-grouper
-- description taking the grouper's.
SELECT code, code_type, seq, grouper_id, grouper_desc, sub_grouper_id,
       CASE WHEN sub_grouper_desc = '' THEN grouper_desc ELSE sub_grouper_desc END
         AS sub_grouper_desc
FROM (SELECT code, code_type, coalesce(seq, '') AS seq, coalesce(grouper_id, '') AS grouper_id,
             coalesce(grouper_desc, '') AS grouper_desc,
             coalesce(sub_grouper_id, '') AS sub_grouper_id,
             coalesce(sub_grouper_desc, '') AS sub_grouper_desc,
             row_number() OVER (PARTITION BY code, code_type
                                ORDER BY CAST(seq AS DECIMAL(38,0)) DESC) AS rn
      FROM proc_master WHERE code IS NOT NULL AND code <> '')
WHERE rn = 1
