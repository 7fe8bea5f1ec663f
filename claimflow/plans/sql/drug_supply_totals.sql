-- Fills, members, days of supply and paid per drug code.
SELECT svc_ndc_code, count(*) AS fills, count(DISTINCT dw_member_id) AS members,
       coalesce(sum(CAST(svc_days_of_supply AS BIGINT)), 0) AS days_supply,
       coalesce(sum(CAST(rev_paid_amt AS DOUBLE)), 0.0) AS paid
FROM rx_fills GROUP BY svc_ndc_code
