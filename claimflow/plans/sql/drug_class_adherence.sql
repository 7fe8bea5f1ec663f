-- Steps through the fills one by one, carrying the first day without supply.
WITH RECURSIVE fills AS (
    SELECT dw_member_id, svc_rx_class_code, svc_service_frm_date AS day, svc_days_of_supply AS supply,
           ROW_NUMBER() OVER (PARTITION BY dw_member_id, svc_rx_class_code
                              ORDER BY svc_service_frm_date, dw_record_id) AS n
    FROM (SELECT DISTINCT dw_record_id, dw_member_id, svc_rx_class_code, svc_service_frm_date,
                 svc_days_of_supply FROM rx_fills)
    WHERE svc_service_frm_date BETWEEN DATE '2013-10-01' AND DATE '2014-09-30'
      AND svc_days_of_supply > 0 AND svc_rx_class_code <> ''
), used AS (
    SELECT dw_member_id, svc_rx_class_code, n, day AS first_fill, day + supply AS free_from,
           LEAST(day + supply, DATE '2014-10-01') - day AS covered
    FROM fills WHERE n = 1
    UNION ALL
    SELECT f.dw_member_id, f.svc_rx_class_code, f.n, first_fill, GREATEST(day, free_from) + supply,
           covered + GREATEST(0, LEAST(GREATEST(day, free_from) + supply, DATE '2014-10-01')
                                 - GREATEST(day, free_from))
    FROM used u JOIN fills f ON f.dw_member_id = u.dw_member_id
                            AND f.svc_rx_class_code = u.svc_rx_class_code AND f.n = u.n + 1
)
SELECT dw_member_id, svc_rx_class_code, MAX(n) AS fills, first_fill,
       CAST(DATE '2014-10-01' - first_fill AS INTEGER) AS treatment_days,
       CAST(MAX(covered) AS INTEGER) AS covered_days,
       MAX(covered) / (DATE '2014-10-01' - first_fill) AS pdc,
       MAX(covered) / (DATE '2014-10-01' - first_fill) >= 0.8 AS adherent
FROM used GROUP BY dw_member_id, svc_rx_class_code, first_fill
