-- Outage month carved out of September; final units and revenue.
SELECT shop_id, item_id, parent_name, sub_name, sub_sub_name, yearmonth, price, m_sold, m_sold_adj,
       f AS m_sold_adj_final, f * price AS omset
FROM (
  SELECT *,
    CASE
      WHEN yearmonth = '202008' AND lead(yearmonth) OVER w = '202009'
        THEN round((lead(days_m_sold) OVER w - lead(day_1st) OVER w) / NULLIF(lead(days_m_sold) OVER w, 0)
                   * lead(m_sold_adj) OVER w)
      WHEN yearmonth = '202009' THEN round(day_1st / NULLIF(days_m_sold, 0) * m_sold_adj)
      ELSE round(m_sold_adj)
    END AS f
  FROM backfill_gap_attributes
  WINDOW w AS (PARTITION BY item_id ORDER BY yearmonth NULLS FIRST, shop_id NULLS FIRST, scraper_timestamp NULLS FIRST, parent_name NULLS FIRST, sub_name NULLS FIRST, sub_sub_name NULLS FIRST)
)
WHERE f IS NOT NULL
