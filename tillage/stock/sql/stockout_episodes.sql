WITH marked AS (
    SELECT *, balance_after <= 0 AND coalesce(lag(balance_after) OVER timeline > 0, true) AS opens,
           lead(created_at) OVER timeline AS next_at
    FROM movements WHERE inventory_id IS NOT NULL AND balance_after IS NOT NULL AND created_at IS NOT NULL
    WINDOW timeline AS (PARTITION BY inventory_id ORDER BY place)
)
SELECT inventory_id, episode_no, min(created_at) AS started_at, last(next_at ORDER BY place) AS ended_at,
       (epoch_us(ended_at) - epoch_us(started_at)) / 3600e6 AS hours_out, count(*) AS movements,
       min(balance_after) AS lowest_balance
FROM (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY inventory_id ORDER BY place))::INTEGER AS episode_no
    FROM marked WHERE balance_after <= 0
) GROUP BY 1, 2
