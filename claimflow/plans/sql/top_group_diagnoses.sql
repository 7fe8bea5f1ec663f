-- Each employer group's three most frequent primary diagnosis codes.
SELECT ins_emp_group_id, rank, svc_diag_1_code, lines
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY ins_emp_group_id
                                        ORDER BY lines DESC, svc_diag_1_code) AS INTEGER) AS rank
      FROM (SELECT ins_emp_group_id, svc_diag_1_code, count(*) AS lines
            FROM medical_lines WHERE svc_diag_1_code IS NOT NULL AND svc_diag_1_code <> ''
            GROUP BY 1, 2))
WHERE rank <= 3
