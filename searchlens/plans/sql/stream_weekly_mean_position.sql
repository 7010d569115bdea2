-- Mean position per week, the no-week group included.
SELECT CASE WHEN date_diff('day', DATE '2012-11-04', CAST(date_time AS DATE)) > 0
            THEN DATE '2012-11-04' + CAST(7 * (date_diff('day', DATE '2012-11-04', CAST(date_time AS DATE)) // 7) AS INTEGER)
       END AS week, avg(position)::DOUBLE AS value
FROM (SELECT DISTINCT * FROM search_log)
GROUP BY 1
