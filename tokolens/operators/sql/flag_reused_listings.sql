-- Listings reused for other products: at least 4 titles, 3 sub and 3 sub-sub categories.
SELECT *, CAST(CASE WHEN is_items_not_unique THEN 1 ELSE -1 END AS BIGINT) AS score_item_ganti2
FROM (
  SELECT *, coalesce(c_name >= 4 AND c_sub_name >= 3 AND c_sub_sub_name >= 3, false) AS is_items_not_unique
  FROM listing_variants
)
