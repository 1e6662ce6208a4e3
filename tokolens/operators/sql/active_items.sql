-- Passing listings of active shops; an active shop without one keeps (shop, NULL).
SELECT DISTINCT a.shop_id, p.item_id
FROM (SELECT shop_id FROM active_shops WHERE is_active_shop) a
LEFT JOIN (
  SELECT e.shop_id, e.item_id
  FROM item_eligibility e
  JOIN flag_reused_listings r ON e.shop_id = r.shop_id AND e.item_id = r.item_id
  WHERE e.is_parameter_1_2_not_app = -1 AND r.score_item_ganti2 = -1
) p ON a.shop_id = p.shop_id
