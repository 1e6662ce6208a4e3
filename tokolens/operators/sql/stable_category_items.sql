-- Listings with at most 2 parent, 3 sub and 3 sub-sub categories over their rows.
SELECT r.variance, r.shop_id, r.item_id, r.parent_name, r.sub_name, r.sub_sub_name, r.yearmonth, r.price,
       r.m_sold_adj_final, r.omset, r.perc_range, c.c_parent_name, c.c_sub_name, c.c_sub_sub_name
FROM item_price_range r
JOIN (
  SELECT shop_id, item_id, count(DISTINCT parent_name) AS c_parent_name,
         count(DISTINCT sub_name) AS c_sub_name, count(DISTINCT sub_sub_name) AS c_sub_sub_name
  FROM item_price_range GROUP BY shop_id, item_id
) c ON r.shop_id = c.shop_id AND r.item_id = c.item_id
WHERE c.c_parent_name <= 2 AND c.c_sub_name <= 3 AND c.c_sub_sub_name <= 3
