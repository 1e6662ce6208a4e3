-- Units since the previous observed month: the lifetime counter's difference, floored at 0.
SELECT * EXCLUDE (raw), CASE WHEN raw < 0 THEN 0 ELSE raw END AS m_sold
FROM (
  SELECT *,
    CASE WHEN row_number() OVER w = 1 THEN sold30_adj ELSE sold_adj - lag(sold_adj) OVER w END AS raw
  FROM monthly_rollup
  WINDOW w AS (PARTITION BY item_id ORDER BY yearmonth NULLS FIRST, shop_id NULLS FIRST, scraper_timestamp NULLS FIRST, parent_name NULLS FIRST, sub_name NULLS FIRST, sub_sub_name NULLS FIRST)
)
