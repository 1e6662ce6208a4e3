-- Monthly index rows with their listing's annual statistics.
SELECT i.*, v.sum_m_sold_inYear, v.avg_m_sold_adj_inYear, v.variance
FROM item_seasonal_index i
JOIN item_seasonal_variance v ON i.shop_id = v.shop_id AND i.item_id = v.item_id
