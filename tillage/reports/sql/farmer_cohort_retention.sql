WITH activity AS (
    SELECT DISTINCT farmer, date_trunc('month', entry_date) AS active, min(active) OVER (PARTITION BY farmer) AS cohort
    FROM tickets WHERE farmer IS NOT NULL AND created_at IS NOT NULL
), grid AS (
    SELECT cohort, count(DISTINCT farmer) AS cohort_size,
           unnest(generate_series(0, date_diff('month', cohort, (SELECT max(active) FROM activity)))) AS age
    FROM activity GROUP BY cohort
)
SELECT strftime(g.cohort, '%Y-%m') AS cohort_month, age::INTEGER AS months_since, cohort_size,
       count(farmer) AS active_farmers, count(farmer) / cohort_size AS retention
FROM grid g LEFT JOIN activity a ON a.cohort = g.cohort AND date_diff('month', a.cohort, a.active) = age
GROUP BY g.cohort, age, cohort_size
