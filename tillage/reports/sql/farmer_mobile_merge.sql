WITH cleaned AS (
    SELECT *, regexp_replace(farmer_mobile, '[^0-9]', '', 'g') AS digits, trim(farmer_name, ' ') AS name,
           CASE WHEN digits LIKE '91__________' THEN digits[3:] WHEN digits LIKE '0__________' THEN digits[2:]
                ELSE digits END AS clean_mobile
    FROM tickets
)
SELECT clean_mobile, count(DISTINCT farmer_mobile) AS spellings, count(*) AS total_entries,
       sum(units)::BIGINT AS total_quantity, first(name ORDER BY uses DESC, name) FILTER (name <> '') AS usual_name
FROM (SELECT *, count(*) OVER (PARTITION BY clean_mobile, name) AS uses FROM cleaned)
WHERE length(clean_mobile) = 10 AND clean_mobile <> '0000000000' GROUP BY 1
