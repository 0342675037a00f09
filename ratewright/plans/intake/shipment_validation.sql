WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY tracking_id) AS rows_with_id,
        coalesce(length(tracking_id) <= 5 OR tracking_id = 'not_assigned', true) AS bad_id
    FROM shipment
)
SELECT *
FROM (
    SELECT tracking_id, seller_id, created_ts,
        concat_ws(
            ',',
            if(bad_id, 'bad_id', NULL),
            if(NOT bad_id AND rows_with_id > 1, 'repeated_id', NULL),
            if(carrier IS NULL, 'no_carrier', NULL),
            if(seller_id IS NULL, 'no_seller', NULL),
            if(shipment_value >= 0, NULL, 'bad_value'),
            if(
                source_pin IN (SELECT pin FROM geo) AND dest_pin IN (SELECT pin FROM geo),
                NULL,
                'unknown_pin'
            ),
            if(coalesce(dispatch_ts, received_ts, created_ts) IS NULL, 'no_start', NULL),
            if(coalesce(delivered_ts, promise_ts) IS NULL, 'no_end', NULL),
            if(delivered_ts < dispatch_ts, 'time_order', NULL)
        ) AS reasons
    FROM counted
)
WHERE reasons <> ''
