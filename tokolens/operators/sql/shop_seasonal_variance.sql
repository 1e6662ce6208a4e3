-- Variance of each shop's revenue index, on every listing-month row of the shop.
SELECT v.variance, a.shop_id, a.item_id, a.parent_name, a.sub_name, a.sub_sub_name, a.yearmonth,
       a.price, a.m_sold_adj_final, a.omset
FROM active_item_months a
LEFT JOIN (
  SELECT shop_id,
         round(avg(seasonal_index * seasonal_index) - avg(seasonal_index) * avg(seasonal_index), 2) + 0.0 AS variance
  FROM shop_seasonal_index GROUP BY shop_id
) v ON a.shop_id = v.shop_id
