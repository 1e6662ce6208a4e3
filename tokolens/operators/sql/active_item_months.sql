-- Distinct cleaned 2020 rows of the selected listings.
SELECT DISTINCT r.shop_id, r.item_id, r.parent_name, r.sub_name, r.sub_sub_name, r.yearmonth,
       r.price, r.m_sold_adj_final, r.omset
FROM remove_outliers r
JOIN (SELECT DISTINCT shop_id, item_id FROM active_items WHERE item_id IS NOT NULL) a
  ON r.shop_id = a.shop_id AND r.item_id = a.item_id
WHERE r.yearmonth BETWEEN '202001' AND '202012'
