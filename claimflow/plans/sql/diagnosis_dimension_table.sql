-- One row per diagnosis code, highest numeric seq winning, empty grouper description
-- taking the super-grouper's.
SELECT diagnosis_code, seq, grouper_id,
       CASE WHEN grouper_desc = '' THEN super_grouper_desc ELSE grouper_desc END AS grouper_desc,
       super_grouper_id, super_grouper_desc
FROM (SELECT diagnosis_code, coalesce(seq, '') AS seq, coalesce(grouper_id, '') AS grouper_id,
             coalesce(grouper_desc, '') AS grouper_desc,
             coalesce(super_grouper_id, '') AS super_grouper_id,
             coalesce(super_grouper_desc, '') AS super_grouper_desc,
             row_number() OVER (PARTITION BY diagnosis_code
                                ORDER BY CAST(seq AS DECIMAL(38,0)) DESC) AS rn
      FROM diag_master WHERE diagnosis_code IS NOT NULL AND diagnosis_code <> '')
WHERE rn = 1
