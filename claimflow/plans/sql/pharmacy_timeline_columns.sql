-- Pharmacy columns kept, reordered and renamed for the timeline.
SELECT dw_member_id, svc_service_frm_date AS rx_svc_filled_date, svc_ndc_code, rev_paid_amt
FROM rx_fills
