SELECT *
FROM shipment_change
QUALIFY row_number() OVER (PARTITION BY tracking_id, change_ts ORDER BY change_id DESC) = 1
