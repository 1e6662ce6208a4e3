-- Key list (every row's key plus one outage-month key per listing) full-outer-joined to the rows.
SELECT l.shop_id, l.item_id, l.yearmonth, p.parent_name, p.sub_name, p.sub_sub_name,
       p.scraper_timestamp, p.price, p.m_sold, p.day_1st, p.days_m_sold, p.m_sold_adj
FROM (
  SELECT shop_id, item_id, yearmonth FROM prorate_sales
  UNION ALL
  SELECT DISTINCT shop_id, item_id, '202008' FROM prorate_sales
) l
FULL OUTER JOIN prorate_sales p
  ON l.shop_id = p.shop_id AND l.item_id = p.item_id AND l.yearmonth = p.yearmonth
