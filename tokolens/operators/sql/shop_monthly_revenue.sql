-- Listing rows, units and revenue per shop and month.
SELECT shop_id, count(item_id) AS c_item_id, yearmonth,
       sum(m_sold_adj_final) AS sum_m_sold_monthly, sum(omset) AS sum_omset_monthly
FROM active_item_months
GROUP BY shop_id, yearmonth
