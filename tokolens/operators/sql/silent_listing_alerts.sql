-- Pauses of over 45 days between a listing's scrapes that no late scrape can fill any more.
WITH scrapes AS (
    SELECT shop_id, item_id, scraper_timestamp AS last_seen,
           lead(scraper_timestamp) OVER (PARTITION BY shop_id, item_id ORDER BY scraper_timestamp) AS next_seen
    FROM snapshots
)
SELECT DISTINCT shop_id, item_id, last_seen, last_seen + INTERVAL 1080 HOUR AS alert_at
FROM scrapes
WHERE coalesce(next_seen > last_seen + INTERVAL 1080 HOUR, true)
  AND last_seen + INTERVAL 1080 HOUR <= (SELECT max(scraper_timestamp) FROM snapshots) - INTERVAL 720 HOUR
