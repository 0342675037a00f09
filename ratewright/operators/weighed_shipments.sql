WITH weighed AS (
    SELECT s.*, w.estimated_weight_g,
        CASE
            WHEN w.estimated_weight_g > 15000 THEN 10000
            WHEN w.estimated_weight_g <> 0 THEN w.estimated_weight_g
            WHEN s.tracking_id LIKE 'FMP%' THEN 850
            ELSE 1400
        END AS billable_weight_g
    FROM $billable_shipments AS s
    LEFT JOIN $estimated_weight AS w USING (tracking_id)
)
SELECT *,
    billable_weight_g / 1000 AS billable_weight_kg,
    floor(billable_weight_g / 500)::BIGINT * 500 AS bucket_min_g,
    bucket_min_g || '-' || (bucket_min_g + 500) AS weight_bucket_label
FROM weighed
