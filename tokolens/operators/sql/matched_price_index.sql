-- Chained geometric mean of price ratios over listings with a price in a month and the one before it.
WITH months AS (
    SELECT strftime(m, '%Y%m') AS yearmonth, row_number() OVER (ORDER BY m) AS number
    FROM (SELECT unnest(generate_series(strptime(min(yearmonth), '%Y%m'), strptime(max(yearmonth), '%Y%m'), INTERVAL 1 MONTH)) AS m
          FROM monthly_median_price WHERE price_agg > 0 AND yearmonth <> '202008')
    WHERE strftime(m, '%Y%m') <> '202008'
), prices AS (
    SELECT category, shop_id, item_id, number, price_agg
    FROM monthly_median_price JOIN listing_lives USING (shop_id, item_id) JOIN months USING (yearmonth) WHERE price_agg > 0
), steps AS (
    SELECT a.category, a.number, count(*) AS n, avg(ln(a.price_agg / b.price_agg)) AS step
    FROM prices a JOIN prices b ON a.shop_id = b.shop_id AND a.item_id = b.item_id AND a.number = b.number + 1 GROUP BY ALL
)
SELECT c.category, m.yearmonth, coalesce(s.n, 0) AS n_matched,
       100 * exp(sum(coalesce(s.step, 0)) OVER (PARTITION BY c.category ORDER BY m.number)) AS price_index
FROM (SELECT DISTINCT category FROM prices) c CROSS JOIN months m
LEFT JOIN steps s ON s.category IS NOT DISTINCT FROM c.category AND s.number = m.number
