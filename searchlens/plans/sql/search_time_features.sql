-- Calendar features of the search time.
WITH d AS (SELECT DISTINCT srch_id, prop_id, date_time FROM search_log),
t AS (SELECT *, CAST(date_time AS DATE) AS day,
             date_diff('day', DATE '2012-11-04', CAST(date_time AS DATE)) AS n
      FROM d)
SELECT srch_id, prop_id,
       day AS search_date,
       year(date_time) - 2013.0 + (30.0 * month(date_time) + day(date_time)) / 365.0 AS fractional_year,
       CAST(60 * hour(date_time) + minute(date_time) AS INTEGER) AS minute_of_day,
       CASE WHEN n > 0 THEN DATE '2012-11-04' + CAST(7 * (n // 7) AS INTEGER) END AS week_start
FROM t
