WITH arrivals AS (
    SELECT seller_id, origin_ts, shipment_value,
        origin_ts > lag(origin_ts) OVER (PARTITION BY seller_id ORDER BY origin_ts) + to_hours(1)
            AS after_gap
    FROM shipment
    WHERE seller_type = 'Non-FA' AND carrier = 'FSD'
        AND seller_id IS NOT NULL AND origin_ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY seller_id ORDER BY origin_ts) AS van
    FROM arrivals
)
SELECT seller_id, min(origin_ts) AS first_ts, max(origin_ts) AS last_ts, count(*) AS parcels,
    coalesce(sum(shipment_value), 0)::DOUBLE AS goods_value
FROM numbered
GROUP BY seller_id, van
