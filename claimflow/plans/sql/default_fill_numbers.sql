-- NULL pharmacy numbers become zero of their own type.
SELECT dw_record_id, coalesce(rev_paid_amt, CAST(0 AS FLOAT)) AS rev_paid_amt,
       coalesce(svc_days_of_supply, 0) AS svc_days_of_supply,
       coalesce(rev_copay_amt, CAST(0 AS FLOAT)) AS rev_copay_amt
FROM rx_fills
