-- Price extremes and quartiles per listing; listings whose range exceeds 98% are dropped.
SELECT * FROM (
  SELECT *, round((1 - min_price / NULLIF(max_price, 0)) * 100, 2) AS perc_range
  FROM (
    SELECT *,
      max(price) OVER w AS max_price, min(price) OVER w AS min_price,
      quantile_cont(price, 0.75) OVER w AS q_3, quantile_cont(price, 0.5) OVER w AS q_2,
      quantile_cont(price, 0.25) OVER w AS q_1
    FROM shop_seasonal_variance
    WINDOW w AS (PARTITION BY shop_id, item_id)
  )
) WHERE perc_range <= 98
