-- Listings on sale on each day, by looking at every day of every listing's life.
WITH days AS (
    SELECT category, first_seen::DATE AS first_day, last_seen::DATE AS last_day,
           unnest(generate_series(first_seen::DATE, last_seen::DATE, INTERVAL 1 DAY))::DATE AS day
    FROM listing_lives
)
SELECT category, day, count(*) AS n_listings, count(*) FILTER (day = first_day) AS n_started, count(*) FILTER (day = last_day) AS n_ended
FROM days GROUP BY category, day
