WITH bookings AS (
    SELECT seller_id, dest_pin, shipment_value, tracking_id, epoch_us(min(created_ts)) AS booked_us
    FROM $billable_shipments
    WHERE seller_id IS NOT NULL AND dest_pin IS NOT NULL
        AND shipment_value IS NOT NULL AND created_ts IS NOT NULL
    GROUP BY ALL
)
SELECT seller_id, dest_pin, shipment_value, tracking_id, lag(tracking_id) OVER alike AS previous_id,
    (booked_us - lag(booked_us) OVER alike) // 1000000 AS gap_seconds
FROM bookings
WINDOW alike AS (PARTITION BY seller_id, dest_pin, shipment_value ORDER BY booked_us, tracking_id)
QUALIFY booked_us - lag(booked_us) OVER alike <= 600000000
