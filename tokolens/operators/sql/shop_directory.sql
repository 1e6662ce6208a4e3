-- Sized shops with their profiles.
SELECT c.shop_id, c.num_item, c.annual_turnover, c.umkm, s.username, s.name, s.provinsi, s.kabupaten,
       s.kecamatan, s.tipe_toko
FROM classify_shop_size c JOIN shops s ON c.shop_id = s.shop_id
