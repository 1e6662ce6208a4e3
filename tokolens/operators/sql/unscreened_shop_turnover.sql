-- Directory from prorated 2020 sales without screens.
SELECT c.shop_id, c.num_item, c.annual_turnover,
  CASE WHEN c.annual_turnover <= 300000000 THEN 'mikro'
       WHEN c.annual_turnover <= 2500000000 THEN 'kecil'
       WHEN c.annual_turnover <= 50000000000 THEN 'menengah'
       ELSE 'besar' END AS umkm,
  s.username, s.name, s.provinsi, s.kabupaten, s.kecamatan, s.tipe_toko
FROM (
  SELECT shop_id, count(DISTINCT item_id) AS num_item, sum(omset) AS annual_turnover
  FROM prorate_sales WHERE yearmonth BETWEEN '202001' AND '202012' GROUP BY shop_id
) c JOIN shops s ON c.shop_id = s.shop_id
