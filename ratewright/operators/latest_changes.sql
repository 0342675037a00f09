SELECT *
FROM shipment_change
QUALIFY row_number() OVER (PARTITION BY tracking_id ORDER BY change_ts DESC, change_id DESC) = 1
