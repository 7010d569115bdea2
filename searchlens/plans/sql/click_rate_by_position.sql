-- Rows, clicks, bookings and their rates per result-page position, random and ranked pages apart.
SELECT random_bool, position, count(*) AS rows,
       sum(click_bool)::BIGINT AS clicks, sum(booking_bool)::BIGINT AS bookings,
       avg(click_bool)::DOUBLE AS click_rate, avg(booking_bool)::DOUBLE AS booking_rate
FROM (SELECT DISTINCT * FROM search_log)
GROUP BY random_bool, position
