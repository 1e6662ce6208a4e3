-- Day counts between a listing's consecutive scrapes, by calendar month.
SELECT shop_id, item_id, yearmonth, parent_name, sub_name, sub_sub_name,
       d - 1 AS day_1st,
       dim - d + 2 AS day_2nd,
       CASE WHEN row_number() OVER w = 1 THEN 30 + d ELSE d + dpm - lag(d) OVER w END AS days_m_sold,
       coalesce(dim - d + 1 + lead(d) OVER w,
                CASE WHEN row_number() OVER w = 1 THEN 30 + d ELSE d + dpm - lag(d) OVER w END) AS nextd_m_sold
FROM (
  SELECT *,
    day(scraper_timestamp AT TIME ZONE 'UTC') AS d,
    day(last_day(CAST(scraper_timestamp AT TIME ZONE 'UTC' AS DATE))) AS dim,
    day(date_trunc('month', CAST(scraper_timestamp AT TIME ZONE 'UTC' AS DATE)) - INTERVAL 1 DAY) AS dpm
  FROM monthly_rollup
)
WINDOW w AS (PARTITION BY item_id ORDER BY yearmonth NULLS FIRST, shop_id NULLS FIRST, scraper_timestamp NULLS FIRST, parent_name NULLS FIRST, sub_name NULLS FIRST, sub_sub_name NULLS FIRST)
