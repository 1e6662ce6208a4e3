-- Outage-month rows take the next row's category and price and a fixed mid-month time.
SELECT shop_id, item_id, yearmonth,
  CASE WHEN yearmonth = '202008' THEN lead(parent_name) OVER w ELSE parent_name END AS parent_name,
  CASE WHEN yearmonth = '202008' THEN lead(sub_name) OVER w ELSE sub_name END AS sub_name,
  CASE WHEN yearmonth = '202008' THEN lead(sub_sub_name) OVER w ELSE sub_sub_name END AS sub_sub_name,
  CASE WHEN yearmonth = '202008' THEN TIMESTAMPTZ '2020-08-15 12:00:00+00' ELSE scraper_timestamp END AS scraper_timestamp,
  CASE WHEN yearmonth = '202008' THEN lead(price) OVER w ELSE price END AS price,
  m_sold, day_1st, days_m_sold, m_sold_adj
FROM insert_gap_month
WINDOW w AS (PARTITION BY item_id ORDER BY yearmonth NULLS FIRST, shop_id NULLS FIRST, scraper_timestamp NULLS FIRST, parent_name NULLS FIRST, sub_name NULLS FIRST, sub_sub_name NULLS FIRST)
