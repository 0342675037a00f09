WITH readings AS (
    SELECT DISTINCT ON (tracking_id) tracking_id, dead_weight_g
    FROM weight_estimate
    WHERE dead_weight_g > 0
    ORDER BY measured_ts DESC NULLS LAST, dead_weight_g DESC
)
SELECT seller_id, count(*) AS compared,
    count(*) FILTER (sender_weight_g < 0.8 * dead_weight_g) AS understated,
    sum(sender_weight_g)::BIGINT AS declared_g, sum(dead_weight_g)::BIGINT AS measured_g,
    compared >= 10 AND understated > compared / 2 AS flagged
FROM $billable_shipments
JOIN readings USING (tracking_id)
WHERE seller_id IS NOT NULL AND sender_weight_g > 0
GROUP BY seller_id
