-- The calendar 2020-01-01 .. 2030-12-31 with parts, labels, flags; keys are 60-bit MD5 prefixes.
WITH days AS (
    SELECT CAST(d AS DATE) AS date FROM range(DATE '2020-01-01', DATE '2031-01-01', INTERVAL 1 DAY) t(d)
)
SELECT ('0x' || substr(md5(strftime(date, '%Y-%m-%d')), 1, 15))::BIGINT AS date_sk,
       CAST(strftime(date, '%Y%m%d') AS BIGINT) AS date_key, date,
       CAST(year(date) AS BIGINT) AS year, CAST(quarter(date) AS BIGINT) AS quarter,
       CAST(month(date) AS BIGINT) AS month, CAST(strftime(date, '%U') AS BIGINT) AS week,
       CAST(day(date) AS BIGINT) AS day, CAST(dayofyear(date) AS BIGINT) AS day_of_year,
       CAST(dayofweek(date) + 1 AS BIGINT) AS day_of_week,
       strftime(date, '%B') AS month_name, strftime(date, '%b') AS month_name_short,
       strftime(date, '%A') AS day_name, strftime(date, '%a') AS day_name_short,
       'Q' || quarter(date) || ' ' || year(date) AS quarter_year,
       strftime(date, '%b') || ' ' || year(date) AS month_year,
       dayofweek(date) IN (0, 6) AS is_weekend,
       date = date_trunc('month', date) AS is_month_start,
       date = last_day(date) AS is_month_end,
       strftime(date, '%Y-%m-%d') AS date_formatted,
       make_timestamp(CAST(1924992000 AS BIGINT) * 1000000) AS created_at
FROM days
