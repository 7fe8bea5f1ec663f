-- Facility: provider name for UB04 claims (any case), else Other.
SELECT dw_record_id, rev_claim_type,
       CASE WHEN upper(rev_claim_type) = 'UB04' THEN prv_first_name ELSE 'Other' END AS facility
FROM medical_lines
