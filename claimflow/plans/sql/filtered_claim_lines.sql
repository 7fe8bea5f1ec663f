-- Lines of group G0001 with a procedure code starting '27' and a provider name.
SELECT dw_record_id, ins_emp_group_id, svc_procedure_code, prv_first_name
FROM medical_lines
WHERE ins_emp_group_id = 'G0001' AND starts_with(svc_procedure_code, '27')
  AND prv_first_name IS NOT NULL AND prv_first_name <> ''
