WITH arrivals AS (
    SELECT seller_id, origin_ts,
        row_number() OVER (PARTITION BY seller_id, origin_ts::DATE ORDER BY origin_ts) AS place
    FROM shipment
    WHERE seller_type = 'Non-FA' AND carrier = 'FSD'
        AND seller_id IS NOT NULL AND origin_ts IS NOT NULL AND tracking_id IS NOT NULL
)
SELECT seller_id, origin_ts::DATE AS origin_date, if(place = 71, 'BW_70_300', 'GTE_300') AS tier,
    origin_ts AS reached_ts
FROM arrivals
WHERE place IN (71, 300)
