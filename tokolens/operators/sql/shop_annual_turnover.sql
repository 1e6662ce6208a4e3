-- Distinct listings and revenue per shop.
SELECT shop_id, count(DISTINCT item_id) AS num_item, sum(omset) AS annual_turnover
FROM price_clean_sales GROUP BY shop_id
