-- uses: store_branches
SELECT city_id, chain, count(*) AS stores, count(DISTINCT locality) AS localities,
    count(*) FILTER (on_this_phone > 1) AS shared_phone_stores,
    count(*) / sum(count(*)) OVER (PARTITION BY city_id) AS market_share,
    rank() OVER (PARTITION BY city_id ORDER BY count(*) DESC)::INT AS chain_rank
FROM (
    SELECT *, count(phone) OVER (PARTITION BY city_id, chain, phone) AS on_this_phone
    FROM store_branches)
GROUP BY city_id, chain
