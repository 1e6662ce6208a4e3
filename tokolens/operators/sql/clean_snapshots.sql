-- Scrapes with their UTC month and repaired counter; only positive counters are kept.
SELECT * FROM (
  SELECT *,
    strftime(scraper_timestamp AT TIME ZONE 'UTC', '%Y%m') AS yearmonth,
    CASE WHEN sold > sold_historical THEN sold ELSE sold_historical END AS pre_sold_adj
  FROM snapshots
) WHERE pre_sold_adj > 0
