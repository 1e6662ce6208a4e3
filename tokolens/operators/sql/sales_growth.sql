-- Month-over-month growth of prorated units (before imputation).
SELECT *, m_sold_adj / NULLIF(lag(m_sold_adj) OVER w, 0) - 1 AS ch_m_sold_adj
FROM impute_gap_sales
WINDOW w AS (PARTITION BY item_id ORDER BY yearmonth NULLS FIRST, shop_id NULLS FIRST, parent_name NULLS FIRST,
             sub_name NULLS FIRST, sub_sub_name NULLS FIRST, m_sold_adj NULLS FIRST, m_sold NULLS FIRST,
             price NULLS FIRST, m_sold_adj_final NULLS FIRST)
