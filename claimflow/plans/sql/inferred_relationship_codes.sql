-- Empty relationship codes from age at 2014-09-30 for a commercial client.
SELECT dw_record_id, mbr_dob,
       CASE WHEN mbr_relationship_code IS NOT NULL AND mbr_relationship_code <> ''
              THEN mbr_relationship_code
            WHEN age > 26 THEN 'E' WHEN age IS NOT NULL THEN 'D' ELSE '' END
         AS mbr_relationship_code
FROM (SELECT *, CASE WHEN mbr_dob IS NULL OR mbr_dob > DATE '2014-09-30' THEN NULL
                     ELSE 2014 - year(mbr_dob)
                          - CASE WHEN month(mbr_dob) > 9
                                   OR (month(mbr_dob) = 9 AND day(mbr_dob) > 30)
                                 THEN 1 ELSE 0 END END AS age
      FROM member_spans)
