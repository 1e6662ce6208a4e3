-- Exact distinct listings per category for every span of months.
WITH seen AS (
    SELECT DISTINCT parent_name, strftime(scraper_timestamp, '%Y%m') AS yearmonth, shop_id, item_id FROM snapshots
), months AS (
    SELECT DISTINCT yearmonth FROM seen
)
SELECT parent_name, a.yearmonth AS from_month, b.yearmonth AS to_month, count(DISTINCT (shop_id, item_id)) AS n_listings
FROM months a JOIN months b ON a.yearmonth <= b.yearmonth JOIN seen s ON s.yearmonth BETWEEN a.yearmonth AND b.yearmonth
GROUP BY ALL
