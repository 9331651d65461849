SELECT entry_date AS date, year(entry_date)::INTEGER AS year, month(entry_date)::INTEGER AS month,
       quarter(entry_date)::INTEGER AS quarter, weekofyear(entry_date)::INTEGER AS week_of_year,
       (dayofweek(entry_date) + 1)::INTEGER AS day_of_week, dayname(entry_date) AS day_name,
       monthname(entry_date) AS month_name, strftime(entry_date, '%Y-%m') AS year_month,
       isodow(entry_date) >= 6 AS is_weekend, (row_number() OVER (ORDER BY entry_date))::INTEGER AS campaign_day
FROM campaign_days
