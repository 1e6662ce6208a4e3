-- Sum of variant scores per shop; passing only below zero.
SELECT shop_id, s AS pre_score_parameter_3_shop, NOT coalesce(s < 0, false) AS is_parameter_3_not_inc
FROM (SELECT shop_id, CAST(sum(score_item_ganti2) AS BIGINT) AS s FROM flag_reused_listings GROUP BY shop_id)
