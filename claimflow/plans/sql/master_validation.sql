-- Rows, rows missing a field and rows of another version, per master.
SELECT *, bad_width = 0 AND bad_version = 0 AS valid FROM (
SELECT 'diagnosis' AS master, count(*) AS rows,
       count_if(seq IS NULL OR diagnosis_code IS NULL OR description IS NULL
                OR super_grouper_id IS NULL OR super_grouper_desc IS NULL OR grouper_id IS NULL
                OR grouper_desc IS NULL OR old_grouper_id IS NULL OR old_grouper_desc IS NULL
                OR old_sub_grouper_desc IS NULL OR is_icd10 IS NULL OR version IS NULL)
         AS bad_width,
       count_if(version IS NULL OR upper(version) <> 'M1.5') AS bad_version
FROM diag_master
UNION ALL
SELECT 'procedure', count(*),
       count_if(seq IS NULL OR code IS NULL OR short_desc IS NULL OR long_desc IS NULL
                OR code_type IS NULL OR grouper_id IS NULL OR grouper_desc IS NULL
                OR sub_grouper_desc IS NULL OR reserved_8 IS NULL OR reserved_9 IS NULL
                OR reserved_10 IS NULL OR reserved_11 IS NULL OR reserved_12 IS NULL
                OR reserved_13 IS NULL OR reserved_14 IS NULL OR reserved_15 IS NULL
                OR reserved_16 IS NULL OR reserved_17 IS NULL OR sub_grouper_id IS NULL
                OR version IS NULL),
       count_if(version IS NULL OR upper(version) <> 'M1.5')
FROM proc_master
)
