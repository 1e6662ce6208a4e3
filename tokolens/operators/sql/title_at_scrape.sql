-- Every scrape with the latest title seen at or before it.
WITH titles AS (
    SELECT shop_id, item_id, scraper_timestamp AS title_seen_at, min(name) AS title
    FROM listing_history WHERE regexp_matches(name, '[^\s\x{00A0}]') GROUP BY ALL
)
SELECT s.shop_id, s.item_id, s.scraper_timestamp, s.price, s.sold, t.title, t.title_seen_at
FROM snapshots s ASOF LEFT JOIN titles t
  ON s.shop_id = t.shop_id AND s.item_id = t.item_id AND s.scraper_timestamp >= t.title_seen_at
