-- Business size class from annual turnover.
SELECT shop_id, num_item, annual_turnover,
  CASE WHEN annual_turnover <= 300000000 THEN 'mikro'
       WHEN annual_turnover <= 2500000000 THEN 'kecil'
       WHEN annual_turnover <= 50000000000 THEN 'menengah'
       ELSE 'besar' END AS umkm
FROM shop_annual_turnover
