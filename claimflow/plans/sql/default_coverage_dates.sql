-- NULL coverage dates become 2099-12-31.
SELECT dw_record_id, coalesce(ins_med_eff_date, DATE '2099-12-31') AS ins_med_eff_date,
       coalesce(ins_med_term_date, DATE '2099-12-31') AS ins_med_term_date
FROM member_spans
