-- Distinct category/title variants of each cleaned listing over its history, with distinct counts.
SELECT v.shop_id, v.item_id, c.c_parent_name, c.c_sub_name, c.c_sub_sub_name, c.c_name,
       v.parent_name, v.sub_name, v.sub_sub_name, v.name
FROM (
  SELECT DISTINCT h.shop_id, h.item_id, h.parent_name, h.sub_name, h.sub_sub_name, h.name
  FROM listing_history h
  JOIN (SELECT DISTINCT shop_id, item_id FROM remove_outliers) k
    ON h.shop_id = k.shop_id AND h.item_id = k.item_id
  WHERE h.scraper_timestamp IS NOT NULL
) v
JOIN (
  SELECT h.shop_id, h.item_id,
         count(DISTINCT h.parent_name) AS c_parent_name, count(DISTINCT h.sub_name) AS c_sub_name,
         count(DISTINCT h.sub_sub_name) AS c_sub_sub_name, count(DISTINCT h.name) AS c_name
  FROM listing_history h
  JOIN (SELECT DISTINCT shop_id, item_id FROM remove_outliers) k
    ON h.shop_id = k.shop_id AND h.item_id = k.item_id
  WHERE h.scraper_timestamp IS NOT NULL
  GROUP BY h.shop_id, h.item_id
) c ON v.shop_id = c.shop_id AND v.item_id = c.item_id
