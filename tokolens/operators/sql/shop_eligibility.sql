-- Per shop: sum of listing scores, listing count, minus the number of passing listings.
SELECT shop_id,
       CAST(sum(is_parameter_1_2_not_app) AS BIGINT) AS s_p_1_pre,
       count(item_id) AS c_item,
       CAST(sum(CASE WHEN is_parameter_1_2_not_app = -1 THEN is_parameter_1_2_not_app END) AS BIGINT) AS sum_p_1,
       sum(CASE WHEN is_parameter_1_2_not_app = -1 THEN is_parameter_1_2_not_app END) IS NULL AS is_p1_p2_not_inc
FROM item_eligibility
GROUP BY shop_id
