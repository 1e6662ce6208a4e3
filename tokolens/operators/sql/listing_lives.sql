-- First and last scrape of each listing, and the category of its latest scrape that shows one.
SELECT shop_id, item_id, min(scraper_timestamp) AS first_seen, max(scraper_timestamp) AS last_seen,
       lower(trim(regexp_replace(
           first(parent_name ORDER BY scraper_timestamp DESC, parent_name) FILTER (parent_name IS NOT NULL), '\s+', ' ', 'g'))) AS category
FROM snapshots
GROUP BY shop_id, item_id
