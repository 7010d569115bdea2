-- Children over the party, -2 for an empty party.
WITH d AS (SELECT DISTINCT srch_id, prop_id, srch_adults_count AS a, srch_children_count AS c FROM search_log)
SELECT srch_id, prop_id,
       CASE WHEN a + c > 0 THEN c::DOUBLE / (a + c) ELSE -2.0 END AS children_share
FROM d
