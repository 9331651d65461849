-- Without the landing time.
SELECT * EXCLUDE (entry_date, year_month), 'postgres' AS _source, year_month FROM entry_rows
