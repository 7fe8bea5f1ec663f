-- Completed years at 2014-09-30; NULL for unknown or later births.
SELECT dw_record_id, mbr_dob,
       CAST(CASE WHEN mbr_dob IS NULL OR mbr_dob > DATE '2014-09-30' THEN NULL
                 ELSE 2014 - year(mbr_dob) - CASE WHEN month(mbr_dob) > 9
                   OR (month(mbr_dob) = 9 AND day(mbr_dob) > 30) THEN 1 ELSE 0 END END AS INTEGER)
         AS age
FROM member_spans
