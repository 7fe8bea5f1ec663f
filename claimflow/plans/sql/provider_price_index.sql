-- Providers' paid amounts against the mean price of the procedures they billed.
WITH line AS (
  SELECT DISTINCT dw_record_id, prv_service_provider_id, svc_procedure_type, svc_procedure_code,
         CAST(rev_paid_amt AS DOUBLE) AS paid
  FROM medical_lines
  WHERE rev_paid_amt IS NOT NULL AND prv_service_provider_id <> ''),
priced AS (
  SELECT *, avg(paid) OVER (PARTITION BY svc_procedure_type, svc_procedure_code) AS price
  FROM line)
SELECT prv_service_provider_id, count(*) AS lines,
       count(DISTINCT row(svc_procedure_type, svc_procedure_code)) AS procedures,
       sum(paid) AS paid, sum(price) AS expected_paid,
       CASE WHEN sum(price) > 0 THEN sum(paid) / sum(price) END AS cost_index
FROM priced
GROUP BY prv_service_provider_id
