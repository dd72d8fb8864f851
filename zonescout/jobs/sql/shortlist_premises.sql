-- uses: recommend_zones, rent_outliers
SELECT zone_id, category,
    row_number() OVER (PARTITION BY zone_id, category ORDER BY rent_per_m2, ad_id)::INT AS offer_no,
    choice, ad_id, rent_egp, area_m2, rent_per_m2
FROM recommend_zones JOIN listing_rent_per_m2 USING (zone_id)
WHERE unit_type = 'shop' AND rent_egp > 0 AND ad_id NOT IN (SELECT ad_id FROM rent_outliers)
QUALIFY offer_no <= 3
