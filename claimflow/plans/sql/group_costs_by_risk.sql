WITH profile AS (
    SELECT * FROM (
        SELECT dw_member_id, ins_emp_group_id, UPPER(TRIM(mbr_gender)) AS sex,
               CASE WHEN mbr_dob <= DATE '2014-09-30'
                    THEN CAST(2014 - YEAR(mbr_dob) - CASE WHEN (MONTH(mbr_dob), DAY(mbr_dob)) > (9, 30)
                                                          THEN 1 ELSE 0 END AS INTEGER) END AS age,
               ROW_NUMBER() OVER (PARTITION BY dw_member_id ORDER BY
                   ins_med_term_date DESC NULLS LAST, ins_med_eff_date DESC NULLS LAST,
                   mbr_relationship_code DESC NULLS LAST, ins_emp_group_id DESC NULLS LAST,
                   dw_record_id DESC) AS n
        FROM member_spans) WHERE n = 1
), grouper AS (
    SELECT diagnosis_code, ARG_MAX(COALESCE(grouper_id, ''), CAST(seq AS BIGINT)) AS grouper_id
    FROM diag_master WHERE diagnosis_code <> '' GROUP BY diagnosis_code
), coded AS (
    SELECT dw_member_id, UNNEST([svc_diag_1_code, svc_diag_2_code, svc_diag_3_code, svc_diag_4_code,
        svc_diag_5_code, svc_diag_6_code, svc_diag_7_code, svc_diag_8_code, svc_diag_9_code]) AS code
    FROM medical_lines WHERE svc_service_frm_date BETWEEN DATE '2013-10-01' AND DATE '2014-09-30'
), factor AS (
    SELECT dw_member_id, 'diagnosis' AS factor_type, grouper_id AS factor_code
    FROM coded JOIN grouper ON code = diagnosis_code WHERE grouper_id <> ''
    UNION
    SELECT dw_member_id, 'drug', svc_rx_class_code FROM rx_fills
    WHERE svc_service_frm_date BETWEEN DATE '2013-10-01' AND DATE '2014-09-30'
      AND svc_rx_class_code <> ''
), applied AS (
    SELECT dw_member_id, model, factor_type, weight FROM factor JOIN risk_weights
        USING (factor_type, factor_code)
    UNION ALL
    SELECT dw_member_id, model, factor_type, weight FROM profile p JOIN risk_weights w
        ON factor_type = 'demographic' AND w.sex = p.sex AND age BETWEEN age_from AND age_to
), scored AS (
    SELECT p.dw_member_id, m.model, ins_emp_group_id,
           COALESCE(SUM(weight) FILTER (factor_type = 'demographic'), 0) AS demographic,
           COALESCE(SUM(weight) FILTER (factor_type = 'diagnosis'), 0) AS diagnosis,
           COALESCE(SUM(weight) FILTER (factor_type = 'drug'), 0) AS drug,
           COALESCE(SUM(weight), 0) AS risk
    FROM profile p CROSS JOIN (SELECT DISTINCT model FROM risk_weights) m
    LEFT JOIN applied a ON a.dw_member_id = p.dw_member_id AND a.model = m.model
    GROUP BY p.dw_member_id, m.model, ins_emp_group_id
), cost AS (
    SELECT dw_member_id, SUM(CAST(rev_paid_amt AS DOUBLE)) AS paid FROM (
        SELECT DISTINCT 'medical', dw_record_id, dw_member_id, rev_paid_amt FROM medical_lines
        WHERE svc_service_frm_date BETWEEN DATE '2013-10-01' AND DATE '2014-09-30'
        UNION ALL
        SELECT DISTINCT 'pharmacy', dw_record_id, dw_member_id, rev_paid_amt FROM rx_fills
        WHERE svc_service_frm_date BETWEEN DATE '2013-10-01' AND DATE '2014-09-30')
    GROUP BY dw_member_id
), grouped AS (
    SELECT model, ins_emp_group_id, COUNT(*) AS members, SUM(risk) AS risk,
           SUM(demographic) AS demographic, SUM(diagnosis) AS diagnosis, SUM(drug) AS drug,
           COALESCE(SUM(paid), 0) AS paid
    FROM scored LEFT JOIN cost USING (dw_member_id) GROUP BY model, ins_emp_group_id
)
SELECT model, ins_emp_group_id, members, risk / members AS mean_risk,
       100 * demographic / NULLIF(risk, 0) AS demographic_pct,
       100 * diagnosis / NULLIF(risk, 0) AS diagnosis_pct, 100 * drug / NULLIF(risk, 0) AS drug_pct,
       paid, SUM(paid) OVER of_model * risk / NULLIF(SUM(risk) OVER of_model, 0) AS expected_paid
FROM grouped WINDOW of_model AS (PARTITION BY model)
