-- UTC calendar parts of each successful checkout's epoch seconds.
SELECT order_id, time_stamp,
       make_timestamp(time_stamp * 1000000) AS checkout_timestamp,
       CAST(make_timestamp(time_stamp * 1000000) AS DATE) AS checkout_date,
       CAST(year(make_timestamp(time_stamp * 1000000)) AS BIGINT) AS checkout_year,
       CAST(month(make_timestamp(time_stamp * 1000000)) AS BIGINT) AS checkout_month,
       CAST(day(make_timestamp(time_stamp * 1000000)) AS BIGINT) AS checkout_day,
       CAST(dayofweek(make_timestamp(time_stamp * 1000000)) + 1 AS BIGINT) AS checkout_day_of_week,
       CAST(hour(make_timestamp(time_stamp * 1000000)) AS BIGINT) AS checkout_hour,
       local_time
FROM raw_events
WHERE collection = 'checkout_success'
