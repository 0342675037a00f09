WITH readings AS $all_readings, routings AS $all_routings
SELECT *
FROM (
    WITH weight_estimate AS (SELECT * FROM readings), air_hops AS (SELECT * FROM routings)
    SELECT * FROM $shipment_revenue
)
