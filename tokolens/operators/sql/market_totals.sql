-- Totals by province, category level and month, with distinct counts taken directly.
WITH provinces AS (
    SELECT DISTINCT shop_id, provinsi FROM shops
), rows AS (
    SELECT false AS all_provinces, provinsi, s.* FROM price_clean_sales s JOIN provinces USING (shop_id)
    UNION ALL
    SELECT true, NULL, s.* FROM price_clean_sales s WHERE shop_id IN (SELECT shop_id FROM provinces)
)
SELECT all_provinces, provinsi,
       3 - grouping(parent_name) - grouping(sub_name) - grouping(sub_sub_name) AS category_levels, parent_name, sub_name, sub_sub_name,
       grouping(yearmonth) = 1 AS all_months, yearmonth,
       sum(m_sold_adj_final) AS units, sum(omset) AS revenue,
       count(DISTINCT (shop_id, item_id)) AS n_items, count(DISTINCT shop_id) AS n_shops
FROM rows
GROUP BY all_provinces, provinsi, ROLLUP (parent_name, sub_name, sub_sub_name), CUBE (yearmonth)
