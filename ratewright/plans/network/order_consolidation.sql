WITH parcels AS (
    SELECT merchant_ref, seller_id, dest_pin, created_ts::DATE AS booking_date, tracking_id,
        max(billable_weight_g) AS grams
    FROM $weighed_shipments
    WHERE shipment_type = 'forward' AND billable_weight_g > 0 AND merchant_ref IS NOT NULL
        AND seller_id IS NOT NULL AND dest_pin IS NOT NULL AND created_ts IS NOT NULL
    GROUP BY ALL
)
SELECT merchant_ref, seller_id, dest_pin, booking_date, count(*) AS parcels,
    sum(grams)::BIGINT AS weight_g, sum(grams // 500 + 1)::BIGINT AS slabs_apart,
    weight_g // 500 + 1 AS slabs_together, slabs_apart - slabs_together AS slabs_saved
FROM parcels
GROUP BY merchant_ref, seller_id, dest_pin, booking_date
HAVING count(*) > 1
