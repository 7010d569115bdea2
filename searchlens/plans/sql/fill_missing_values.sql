-- Distinct rows with every numeric null replaced by -2, types kept.
SELECT srch_id, date_time, COALESCE(COLUMNS(* EXCLUDE (srch_id, date_time)), -2)
FROM (SELECT DISTINCT * FROM search_log)
