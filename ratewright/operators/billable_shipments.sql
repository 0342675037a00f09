SELECT *
FROM shipment
WHERE carrier IN ('FSD', '3PL') AND length(tracking_id) >= 6 AND tracking_id <> 'not_assigned'
