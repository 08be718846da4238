SELECT DISTINCT
    match_date AS full_date, isodow(match_date) - 1 AS day_of_week, dayname(match_date) AS day_name,
    day(match_date) AS day_of_month, month(match_date) AS month_num,
    monthname(match_date) AS month_name, quarter(match_date) AS quarter, year(match_date) AS year,
    year(match_date) AS league_season, isodow(match_date) IN (6, 7) AS is_weekend
FROM match_rows WHERE match_date IS NOT NULL
