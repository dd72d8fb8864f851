-- uses: rent_values
SELECT layer, date_trunc('month', scraped_at AT TIME ZONE 'UTC')::DATE AS scrape_month,
    count(*) AS row_count, count(DISTINCT ad_id) AS ads, max(sent_at) AS last_sent_at
FROM (
    SELECT 'raw' AS layer, * FROM rent_ads
    UNION ALL
    SELECT DISTINCT 'processed', * FROM rent_ads
    WHERE rent_text IN (SELECT rent_text FROM rent_values WHERE rent_egp IS NOT NULL))
GROUP BY layer, scrape_month
