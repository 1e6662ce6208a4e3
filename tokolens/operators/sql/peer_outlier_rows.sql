-- Rows dropped as outliers, with the fences of their peer group.
SELECT shop_id, item_id, parent_name, sub_name, sub_sub_name, yearmonth, price, ch_m_sold_adj,
       is_outlier_price, is_outlier_m_sold, price_low, price_high, growth_low, growth_high
FROM flagged_outliers
WHERE is_outlier_price OR is_outlier_m_sold
