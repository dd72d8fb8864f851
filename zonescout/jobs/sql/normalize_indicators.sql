-- uses: zone_indicators
SELECT zone_id, category, city_id,
    (pop_density - min(pop_density) OVER peers) / coalesce(
        nullif(max(pop_density) OVER peers - min(pop_density) OVER peers, 0), 1) AS pop_density,
    (nightlight - min(nightlight) OVER peers) / coalesce(
        nullif(max(nightlight) OVER peers - min(nightlight) OVER peers, 0), 1) AS nightlight,
    (accessibility - min(accessibility) OVER peers) / coalesce(
        nullif(max(accessibility) OVER peers - min(accessibility) OVER peers, 0), 1)
        AS accessibility,
    (rent - min(rent) OVER peers) / coalesce(
        nullif(max(rent) OVER peers - min(rent) OVER peers, 0), 1) AS rent,
    (competitors - min(competitors) OVER peers) / coalesce(
        nullif(max(competitors) OVER peers - min(competitors) OVER peers, 0), 1) AS competitors
FROM zone_indicators
WINDOW peers AS (PARTITION BY city_id, category)
