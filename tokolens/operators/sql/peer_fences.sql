-- Tukey fences of price and growth per category triple and month.
SELECT parent_name, sub_name, sub_sub_name, yearmonth,
       price_q1, price_q3,
       price_q1 - 1.5::DOUBLE * (price_q3 - price_q1) AS price_low,
       price_q3 + 1.5::DOUBLE * (price_q3 - price_q1) AS price_high,
       growth_q1, growth_q3,
       growth_q1 - 1.5::DOUBLE * (growth_q3 - growth_q1) AS growth_low,
       growth_q3 + 1.5::DOUBLE * (growth_q3 - growth_q1) AS growth_high
FROM (
  SELECT parent_name, sub_name, sub_sub_name, yearmonth,
         quantile_cont(price, 0.25) + 0.0 AS price_q1, quantile_cont(price, 0.75) + 0.0 AS price_q3,
         quantile_cont(ch_m_sold_adj, 0.25) + 0.0 AS growth_q1, quantile_cont(ch_m_sold_adj, 0.75) + 0.0 AS growth_q3
  FROM sales_growth
  GROUP BY parent_name, sub_name, sub_sub_name, yearmonth
)
