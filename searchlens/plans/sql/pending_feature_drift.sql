-- Null shares, unseen ids and greatest distance of cumulative shares per raw column.
WITH dl AS (SELECT COLUMNS(* EXCLUDE (srch_id, date_time, position, click_bool, gross_bookings_usd, booking_bool))::DOUBLE
            FROM (SELECT DISTINCT * FROM search_log)),
dp AS (SELECT COLUMNS(* EXCLUDE (srch_id, date_time))::DOUBLE FROM (SELECT DISTINCT * FROM pending_searches)),
l AS (SELECT column_name, value FROM dl UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))),
p AS (SELECT column_name, value FROM dp UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))),
v AS (SELECT column_name, value, count(*) FILTER (side = 0) AS l, count(*) FILTER (side = 1) AS p
      FROM (SELECT column_name, value, 0 AS side FROM l UNION ALL SELECT column_name, value, 1 FROM p) GROUP BY ALL),
c AS (SELECT column_name, sum(l) OVER u / sum(l) OVER a AS lc, sum(p) OVER u / sum(p) OVER a AS pc
      FROM v WHERE value IS NOT NULL
      WINDOW u AS (PARTITION BY column_name ORDER BY value), a AS (PARTITION BY column_name)),
k AS (SELECT column_name, max(abs(lc - pc)) AS distance FROM c GROUP BY column_name),
t AS (SELECT column_name,
             coalesce(sum(l) FILTER (value IS NULL), 0) / sum(l) AS log_null_share,
             coalesce(sum(p) FILTER (value IS NULL), 0) / sum(p) AS pending_null_share,
             coalesce(sum(p) FILTER (l = 0), 0) / sum(p) AS unseen,
             column_name IN ('site_id', 'visitor_location_country_id', 'prop_country_id', 'prop_id', 'srch_destination_id') AS is_id
      FROM v GROUP BY column_name)
SELECT column_name, log_null_share, pending_null_share,
       CASE WHEN is_id THEN unseen END AS unseen_share, CASE WHEN NOT is_id THEN distance END AS distance
FROM t LEFT JOIN k USING (column_name)
