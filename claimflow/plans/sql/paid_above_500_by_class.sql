-- Pharmacy paid strictly above 500 per drug class, 0 when none.
SELECT svc_rx_class_code,
       coalesce(sum(CASE WHEN CAST(rev_paid_amt AS DOUBLE) > 500
                         THEN CAST(rev_paid_amt AS DOUBLE) END), 0.0) AS paid_above_500
FROM rx_fills GROUP BY svc_rx_class_code
