-- Scrapes with a fault, and repeats of a scrape.
WITH checked AS (
    SELECT *, NOT coalesce(price > 0 AND isfinite(price), false) AS bad_price,
           coalesce(sold_historical < 0 OR sold_historical = 2147483647, true) OR coalesce(sold < 0, false) AS bad_counter,
           coalesce(ingested_at < scraper_timestamp, false) AS bad_time,
           row_number() OVER (PARTITION BY shop_id, item_id, parent_name, sub_name, sub_sub_name, scraper_timestamp, price, sold,
                              sold_historical, ingested_at) > 1 AS is_repeat
    FROM snapshots
)
SELECT * FROM checked WHERE bad_price OR bad_counter OR bad_time OR is_repeat
