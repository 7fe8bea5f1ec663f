-- Distinct female and male members per employer group, their total and the dominant sex.
SELECT ins_emp_group_id, female, male, female + male AS total,
       CASE WHEN female > male THEN 'Female' ELSE 'Male' END AS dominant
FROM (SELECT ins_emp_group_id,
             count(DISTINCT CASE WHEN mbr_gender = 'F' THEN dw_member_id END) AS female,
             count(DISTINCT CASE WHEN mbr_gender = 'M' THEN dw_member_id END) AS male
      FROM member_spans GROUP BY ins_emp_group_id)
