-- Product-limit estimate of the days that listings stay on sale.
WITH lives AS (
    SELECT category, date_diff('day', first_seen::DATE, last_seen::DATE) AS days,
           last_seen < (SELECT max(last_seen) FROM listing_lives) - INTERVAL 1440 HOUR AS ended
    FROM listing_lives
), ends AS (
    SELECT category, days, count(*) AS n_ended FROM lives WHERE ended GROUP BY category, days
), risks AS (
    SELECT e.category, e.days, e.n_ended, count(*) AS n_at_risk
    FROM ends e JOIN lives l ON e.category IS NOT DISTINCT FROM l.category AND l.days >= e.days GROUP BY ALL
)
SELECT category, days, n_at_risk, n_ended,
       product(1 - n_ended / n_at_risk) OVER (PARTITION BY category ORDER BY days) AS survival
FROM risks
