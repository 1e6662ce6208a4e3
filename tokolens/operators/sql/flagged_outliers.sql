-- Every growth row with its peer fences and both outlier flags.
SELECT g.*, f.price_low, f.price_high, f.growth_low, f.growth_high,
       coalesce(g.price < f.price_low OR g.price > f.price_high, false) AS is_outlier_price,
       coalesce(g.ch_m_sold_adj < f.growth_low OR g.ch_m_sold_adj > f.growth_high, false) AS is_outlier_m_sold
FROM sales_growth g
LEFT JOIN peer_fences f
  ON g.parent_name IS NOT DISTINCT FROM f.parent_name AND g.sub_name IS NOT DISTINCT FROM f.sub_name
 AND g.sub_sub_name IS NOT DISTINCT FROM f.sub_sub_name AND g.yearmonth IS NOT DISTINCT FROM f.yearmonth
