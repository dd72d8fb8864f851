-- uses: named_city_features
SELECT DISTINCT city_id, name, latitude, longitude FROM named_city_features WHERE is_cafe
