WITH coded AS (
    SELECT DISTINCT line, dw_member_id, s.t AS code_type, s.c AS code
    FROM (SELECT ROW_NUMBER() OVER () AS line, dw_member_id, UNNEST([
            {t: 'Diagnosis', c: svc_diag_1_code}, {t: 'Diagnosis', c: svc_diag_2_code},
            {t: 'Diagnosis', c: svc_diag_3_code}, {t: 'Diagnosis', c: svc_diag_4_code},
            {t: 'Diagnosis', c: svc_diag_5_code}, {t: 'Diagnosis', c: svc_diag_6_code},
            {t: 'Diagnosis', c: svc_diag_7_code}, {t: 'Diagnosis', c: svc_diag_8_code},
            {t: 'Diagnosis', c: svc_diag_9_code},
            {t: COALESCE(svc_procedure_type, ''), c: svc_procedure_code},
            {t: 'Rev Code', c: svc_rev_code}, {t: 'CPT4', c: svc_cpt_code},
            {t: 'ICD10', c: svc_icd_proc_1_code}, {t: 'ICD10', c: svc_icd_proc_2_code},
            {t: 'DRG 27', c: svc_drg_code}, {t: 'HCPCS', c: svc_hcpcs_code}]) AS s
          FROM medical_lines)
    WHERE s.c <> ''
), master AS (
    SELECT DISTINCT 'Diagnosis' AS code_type, diagnosis_code AS code FROM diag_master
    WHERE diagnosis_code <> ''
    UNION SELECT code_type, code FROM proc_master WHERE code <> ''
)
SELECT code_type, code, COUNT(*) AS lines, COUNT(DISTINCT dw_member_id) AS members,
       (SELECT MIN(m.code) FROM master m WHERE LOWER(m.code_type) = LOWER(c.code_type)
          AND LOWER(REPLACE(REPLACE(m.code, '.', ''), ' ', ''))
              = LOWER(REPLACE(REPLACE(c.code, '.', ''), ' ', ''))) AS suggested_code
FROM coded c WHERE (code_type, code) NOT IN (SELECT (code_type, code) FROM master)
GROUP BY code_type, code
