-- Price range of 95% or more flags the listing.
SELECT *, coalesce(perc_range >= 95, false) AS is_price_anom FROM stable_category_items
