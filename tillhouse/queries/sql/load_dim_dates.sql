-- uses: raw_tables, sales, calendar
SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_surr_id, full_date,
    day(full_date)::INT AS day_of_month, month(full_date)::INT AS month_of_year, year(full_date)::INT AS year_of_date,
    quarter(full_date)::INT AS quarter_of_year, week(full_date)::INT AS week_of_year,
    dayname(full_date) AS day_name, monthname(full_date) AS month_name, isodow(full_date) > 5 AS is_weekend,
    month(full_date - 1) <> month_of_year AS is_month_start, month(full_date + 1) <> month_of_year AS is_month_end,
    quarter(full_date - 1) <> quarter_of_year AS is_quarter_start,
    quarter(full_date + 1) <> quarter_of_year AS is_quarter_end,
    year(full_date - 1) <> year_of_date AS is_year_start, year(full_date + 1) <> year_of_date AS is_year_end, load_no
FROM calendar
