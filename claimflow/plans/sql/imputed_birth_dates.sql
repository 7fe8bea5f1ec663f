-- Missing birth dates from the relationship class, cycle end 2014-09-30.
SELECT dw_record_id, mbr_relationship_class,
       coalesce(mbr_dob, CASE WHEN lower(mbr_relationship_class) IN ('dependent', 'other')
                                THEN DATE '2006-09-30'
                              WHEN lower(mbr_relationship_class) IN ('employee', 'spouse')
                                THEN DATE '1987-09-30' END) AS mbr_dob
FROM member_spans
