-- Shop-month revenue ratio to the row-weighted shop mean, and its row-weighted variance.
SELECT shop_id, item_id, parent_name, sub_name, sub_sub_name, yearmonth, price, m_sold_adj_final, omset,
       is_price_anom, omset_bulanan, avg_new, seasonal_ratio_new,
       round(avg(seasonal_ratio_new * seasonal_ratio_new) OVER s
             - avg(seasonal_ratio_new) OVER s * avg(seasonal_ratio_new) OVER s, 5) AS var_omset_new
FROM (
  SELECT *, omset_bulanan / NULLIF(avg_new, 0) AS seasonal_ratio_new
  FROM (
    SELECT x.*, sum(x.omset_bulanan) OVER (PARTITION BY x.shop_id) / m.n_months AS avg_new
    FROM (
      SELECT *, sum(omset) OVER (PARTITION BY shop_id, yearmonth) AS omset_bulanan FROM flag_price_anomalies
    ) x
    JOIN (SELECT shop_id, count(DISTINCT yearmonth) AS n_months FROM flag_price_anomalies GROUP BY shop_id) m
      ON x.shop_id = m.shop_id
  )
)
WINDOW s AS (PARTITION BY shop_id)
