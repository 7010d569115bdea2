-- One row per distinct search-log row.
SELECT DISTINCT * FROM search_log
