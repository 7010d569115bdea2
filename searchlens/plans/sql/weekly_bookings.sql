-- Bookings per week, rows without a week dropped.
SELECT week, sum(booking_bool)::BIGINT AS value
FROM (SELECT CASE WHEN date_diff('day', DATE '2012-11-04', CAST(date_time AS DATE)) > 0
            THEN DATE '2012-11-04' + CAST(7 * (date_diff('day', DATE '2012-11-04', CAST(date_time AS DATE)) // 7) AS INTEGER)
       END AS week, booking_bool FROM (SELECT DISTINCT * FROM search_log))
WHERE week IS NOT NULL
GROUP BY week
