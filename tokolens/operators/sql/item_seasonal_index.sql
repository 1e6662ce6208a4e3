-- Monthly seasonal index of each listing in 2020; listings without sales vanish.
SELECT shop_id, item_id, yearmonth, m_sold_adj_final, average_in_aYear, sum_m_sold_adj_final, c_yearmonth,
       m_sold_adj_final / NULLIF(average_in_aYear, 0) AS seasonal_index
FROM (
  SELECT *, sum_m_sold_adj_final / c_yearmonth AS average_in_aYear
  FROM (
    SELECT *,
      sum(m_sold_adj_final) OVER (PARTITION BY shop_id, item_id) AS sum_m_sold_adj_final,
      count(yearmonth) OVER (PARTITION BY shop_id, item_id) AS c_yearmonth
    FROM (
      SELECT shop_id, item_id, yearmonth, max(m_sold_adj_final) AS m_sold_adj_final
      FROM remove_outliers
      WHERE yearmonth BETWEEN '202001' AND '202012'
      GROUP BY shop_id, item_id, yearmonth
    )
  )
)
WHERE m_sold_adj_final / NULLIF(average_in_aYear, 0) IS NOT NULL
