-- Class 'Dependent' where it equals 'dependent' ignoring case.
SELECT dw_record_id,
       CASE WHEN lower(mbr_relationship_class) = 'dependent' THEN 'Dependent'
            ELSE mbr_relationship_class END AS mbr_relationship_class
FROM member_spans
