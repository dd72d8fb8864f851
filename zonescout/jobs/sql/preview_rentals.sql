-- uses: clean_rent_ads
SELECT row_number() OVER (ORDER BY ad_id) AS row_no, ad_id, rent_egp, location
FROM clean_rent_ads
QUALIFY row_no <= 5 OR row_no > count(*) OVER () - 5
