-- Shops in both shop screens; active when both pass.
SELECT e.shop_id, e.s_p_1_pre, e.c_item, e.sum_p_1, e.is_p1_p2_not_inc,
       r.pre_score_parameter_3_shop, r.is_parameter_3_not_inc,
       coalesce(e.is_p1_p2_not_inc = false, false) AND coalesce(r.is_parameter_3_not_inc = false, false) AS is_active_shop
FROM shop_eligibility e JOIN shop_reuse_score r ON e.shop_id = r.shop_id
