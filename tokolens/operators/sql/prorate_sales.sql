-- Units and revenue per calendar month, prorated between consecutive scrapes.
SELECT *, m_sold_adj * price AS omset FROM (
  SELECT *,
    round((day_1st * m_sold) / NULLIF(days_m_sold, 0)
          + day_2nd * (next_m_sold / NULLIF(nextd_m_sold, 0))) AS m_sold_adj
  FROM (
    SELECT c.shop_id, c.item_id, c.yearmonth, c.parent_name, c.sub_name, c.sub_sub_name,
           c.scraper_timestamp, c.price, c.m_sold, i.day_1st, i.day_2nd, i.days_m_sold,
           coalesce(lead(c.m_sold) OVER (PARTITION BY c.item_id ORDER BY c.yearmonth NULLS FIRST, c.shop_id NULLS FIRST,
                    c.scraper_timestamp NULLS FIRST, c.parent_name NULLS FIRST, c.sub_name NULLS FIRST,
                    c.sub_sub_name NULLS FIRST), c.m_sold) AS next_m_sold,
           i.nextd_m_sold
    FROM counter_to_sales c
    JOIN scrape_intervals i
      ON c.shop_id = i.shop_id AND c.item_id = i.item_id AND c.yearmonth = i.yearmonth
     AND c.parent_name IS NOT DISTINCT FROM i.parent_name
     AND c.sub_name IS NOT DISTINCT FROM i.sub_name
     AND c.sub_sub_name IS NOT DISTINCT FROM i.sub_sub_name
  )
)
