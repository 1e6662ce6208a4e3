-- One row per listing, month and category triple, priced at the listing-month median.
SELECT r.shop_id, r.item_id, r.yearmonth, r.parent_name, r.sub_name, r.sub_sub_name,
       r.sold30_adj, r.sold_adj, r.scraper_timestamp, m.price_agg AS price
FROM (
  SELECT shop_id, item_id, yearmonth, parent_name, sub_name, sub_sub_name,
         max(sold) AS sold30_adj, max(pre_sold_adj) AS sold_adj,
         to_timestamp(round(avg(floor(epoch(scraper_timestamp))))) AS scraper_timestamp
  FROM clean_snapshots
  GROUP BY shop_id, item_id, yearmonth, parent_name, sub_name, sub_sub_name
) r
JOIN monthly_median_price m
  ON r.shop_id = m.shop_id AND r.item_id = m.item_id AND r.yearmonth = m.yearmonth
