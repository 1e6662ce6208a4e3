-- Listings without price anomalies, with English month labels for 2020.
SELECT shop_id, item_id, parent_name, sub_name, sub_sub_name, yearmonth, price, m_sold_adj_final, omset,
       variance, perc_range,
       CASE WHEN yearmonth BETWEEN '202001' AND '202012' THEN strftime(strptime(yearmonth, '%Y%m'), '%b %Y') END
         AS year_month
FROM flag_price_anomalies
WHERE NOT is_price_anom
