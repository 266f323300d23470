SELECT
    strftime(day, '%Y%m%d')::BIGINT AS date_key,
    day::DATE AS full_date,
    dayname(day) AS day_of_week,
    dayofmonth(day)::INT AS day_of_month,
    weekofyear(day)::INT AS week_number,
    month(day)::INT AS month_number,
    monthname(day) AS month_name,
    'Q' || quarter(day) AS quarter,
    year(day)::INT AS year,
    isodow(day) >= 6 AS is_weekend,
    strftime(day, '%m-%d') IN ('01-01', '07-04', '12-25') AS is_holiday,
    strftime(day, 'FY%Y-P%m') AS fiscal_period
FROM generate_series(DATE '2021-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days (day)
ANTI JOIN typed_calendar ON day::DATE = typed_calendar.full_date
