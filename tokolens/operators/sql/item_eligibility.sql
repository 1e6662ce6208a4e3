-- Seasonal and short-lived flags per listing, their scores, and the combined pass (-1) or fail (1).
SELECT *,
  CAST(CASE WHEN NOT is_seasonal_item AND NOT is_count_yearmonth_not_app THEN -1 ELSE 1 END AS BIGINT)
    AS is_parameter_1_2_not_app
FROM (
  SELECT *,
    CAST(CASE WHEN is_seasonal_item THEN 1 ELSE -1 END AS BIGINT) AS score_seasonal_item,
    CAST(CASE WHEN is_count_yearmonth_not_app THEN 1 ELSE -1 END AS BIGINT) AS score_yearmonth
  FROM (
    SELECT shop_id, item_id, variance, c_yearmonth, average_in_aYear,
           coalesce(variance > 3.25, false) AS is_seasonal_item,
           NOT coalesce(c_yearmonth >= 5, false) AS is_count_yearmonth_not_app
    FROM (SELECT DISTINCT shop_id, item_id, variance, c_yearmonth, average_in_aYear FROM item_seasonal_profile)
  )
)
