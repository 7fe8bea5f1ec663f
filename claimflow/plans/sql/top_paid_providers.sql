-- The ten providers with the highest paid, ties by id.
SELECT CAST(row_number() OVER (ORDER BY paid DESC, prv_service_provider_id) AS INTEGER) AS rank,
       prv_service_provider_id, lines, paid
FROM (SELECT prv_service_provider_id, count(*) AS lines,
             coalesce(sum(CAST(rev_paid_amt AS DOUBLE)), 0.0) AS paid
      FROM medical_lines
      WHERE prv_service_provider_id IS NOT NULL AND prv_service_provider_id <> ''
      GROUP BY 1)
ORDER BY paid DESC, prv_service_provider_id LIMIT 10
