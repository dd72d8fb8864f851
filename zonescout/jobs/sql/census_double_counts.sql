-- uses: census_entries
WITH places AS (
    SELECT city_id, sum(figure) AS as_given, max(figure) AS resolved,
        list_sum([entry.figure FOR entry IN list(DISTINCT {district: district, figure: figure})])
            AS without_repeats,
        count(DISTINCT district) AS districts, count(DISTINCT figure) AS figures
    FROM census_entries WHERE usable GROUP BY city_id, neighborhood)
SELECT city_id, row_count, unusable_rows, coalesce(sum(as_given), 0)::BIGINT AS total_as_given,
    coalesce(sum(without_repeats), 0)::BIGINT AS total_distinct,
    coalesce(sum(resolved), 0)::BIGINT AS total_resolved,
    count(*) FILTER (districts > 1) AS multi_district, count(*) FILTER (figures > 1) AS conflicting
FROM (
    SELECT city_id, count(*) AS row_count, count(*) FILTER (NOT usable) AS unusable_rows
    FROM census_entries GROUP BY city_id)
LEFT JOIN places USING (city_id)
GROUP BY city_id, row_count, unusable_rows
