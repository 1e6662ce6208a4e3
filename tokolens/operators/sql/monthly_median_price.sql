-- Interpolated median price per shop, listing and month.
SELECT shop_id, item_id, yearmonth, quantile_cont(price, 0.5) AS price_agg
FROM clean_snapshots
GROUP BY shop_id, item_id, yearmonth
