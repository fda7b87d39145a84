SELECT strftime(day, '%Y%m%d')::INT AS date_key, day::DATE AS full_date, year(day)::INT AS "year",
    quarter(day)::INT AS "quarter", 'Q' || quarter(day) || ' ' || year(day) AS quarter_name,
    month(day)::INT AS "month", strftime(day, '%B') AS month_name, strftime(day, '%b') AS month_short,
    count(*) FILTER (dayofyear(day) = 1 OR dayname(day) = 'Sunday') OVER (PARTITION BY year(day) ORDER BY day)::INT
        AS week_of_year,
    dayofweek(day)::INT + 1 AS day_of_week, isodow(day) <= 5 AS is_weekday
FROM generate_series(DATE '2018-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(day)
