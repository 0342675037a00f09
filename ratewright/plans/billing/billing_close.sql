WITH booked AS (SELECT * FROM shipment UNION ALL BY NAME SELECT * FROM $dumped_shipments),
merged AS (WITH shipment AS (SELECT * FROM booked) SELECT * FROM $shipment_merge),
readings AS $all_readings,
routings AS $all_routings,
lines AS (
    WITH shipment AS (SELECT * FROM merged),
    weight_estimate AS (SELECT * FROM readings),
    air_hops AS (SELECT * FROM routings)
    SELECT *, charge = 'replacement_discount' AS is_discount, faulty.tracking_id IS NOT NULL AS held
    FROM $ledger_lines
    LEFT JOIN (SELECT DISTINCT tracking_id FROM $shipment_validation) AS faulty USING (tracking_id)
)
SELECT seller_id, coalesce(dispatch_date_key // 100, 0) AS statement_month,
    count(DISTINCT tracking_id) FILTER (NOT held) AS parcels,
    count(DISTINCT tracking_id) FILTER (unpriced AND NOT held) AS unpriced_parcels,
    (
        round(sum(if(held OR is_discount, 0, amount)), 2)
        - round(sum(if(is_discount AND NOT held, -amount, 0)), 2)
    )::DOUBLE AS amount_due,
    count(DISTINCT tracking_id) FILTER (held) AS held_parcels,
    sum(if(held, amount, 0))::DOUBLE AS held_amount
FROM lines
GROUP BY ALL
