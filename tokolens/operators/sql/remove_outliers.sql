-- Rows that are neither price nor growth outliers.
SELECT shop_id, item_id, parent_name, sub_name, sub_sub_name, yearmonth, price, m_sold, m_sold_adj,
       m_sold_adj_final, omset, ch_m_sold_adj, is_outlier_price, is_outlier_m_sold
FROM flagged_outliers
WHERE NOT is_outlier_price AND NOT is_outlier_m_sold
