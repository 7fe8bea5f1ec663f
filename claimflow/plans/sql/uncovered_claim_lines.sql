-- Medical lines no span of their member covers on the service date, with the reason.
SELECT m.dw_record_id, m.dw_member_id, m.svc_service_frm_date,
       CASE WHEN m.svc_service_frm_date IS NULL THEN 'no_service_date'
            WHEN NOT EXISTS (SELECT 1 FROM member_spans s WHERE s.dw_member_id = m.dw_member_id)
              THEN 'unknown_member'
            ELSE 'not_covered' END AS reason
FROM medical_lines m
WHERE m.svc_service_frm_date IS NULL
   OR NOT EXISTS (SELECT 1 FROM member_spans s
                  WHERE s.dw_member_id = m.dw_member_id
                    AND s.ins_med_eff_date IS NOT NULL AND s.ins_med_term_date IS NOT NULL
                    AND s.ins_med_eff_date <= m.svc_service_frm_date
                    AND m.svc_service_frm_date <= s.ins_med_term_date)
