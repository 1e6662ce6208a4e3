-- Annual units, mean monthly units and population variance of the index per listing.
SELECT shop_id, item_id,
       sum(m_sold_adj_final) AS sum_m_sold_inYear,
       round(avg(average_in_aYear), 2) AS avg_m_sold_adj_inYear,
       round(avg(seasonal_index * seasonal_index) - avg(seasonal_index) * avg(seasonal_index), 2) + 0.0 AS variance
FROM item_seasonal_index
GROUP BY shop_id, item_id
