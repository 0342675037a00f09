WITH shipments AS (
    SELECT * FROM $weighed_shipments LEFT JOIN $air_flags USING (tracking_id)
)
SELECT * FROM $zoned_shipments
