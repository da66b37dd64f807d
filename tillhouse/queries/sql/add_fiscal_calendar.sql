-- uses: raw_tables, sales, calendar
SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_surr_id, full_date,
    (year(full_date) - if(month(full_date) < 4, 1, 0))::INT AS fiscal_year,
    [4, 1, 2, 3][quarter(full_date)] AS fiscal_quarter,
    ['winter', 'spring', 'summer', 'autumn', 'winter'][month(full_date) // 3 + 1] AS season
FROM calendar
