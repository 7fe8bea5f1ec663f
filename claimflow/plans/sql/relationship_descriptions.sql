-- Relationship descriptions from the code alone.
SELECT dw_record_id, mbr_relationship_code,
       CASE WHEN upper(mbr_relationship_code) = 'D' THEN 'Dependent'
            WHEN upper(mbr_relationship_code) IN ('E', 'S') THEN 'Employee'
            ELSE mbr_relationship_code END AS mbr_relationship_desc
FROM member_spans
