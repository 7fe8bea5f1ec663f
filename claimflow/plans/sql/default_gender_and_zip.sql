-- Gender 'U' and zip 'BK' where '' or NULL; white space is a value.
SELECT dw_record_id,
       CASE WHEN mbr_gender IS NULL OR mbr_gender = '' THEN 'U' ELSE mbr_gender END AS mbr_gender,
       CASE WHEN mbr_zip IS NULL OR mbr_zip = '' THEN 'BK' ELSE mbr_zip END AS mbr_zip
FROM member_spans
