WITH weighed AS $weighed_shipments,
medians AS (
    SELECT seller_id, list_sort(list(estimated_weight_g))[(count(*) + 1) // 2] AS median_g
    FROM weighed
    WHERE estimated_weight_g BETWEEN 1 AND 15000
    GROUP BY ALL
)
SELECT seller_id, if(estimated_weight_g > 15000, 'capped', 'default') AS weight_rule,
    count(*) AS affected_rows, sum(billable_weight_g)::BIGINT AS billed_g,
    sum(if(estimated_weight_g > 15000, estimated_weight_g, median_g))::BIGINT AS likely_g,
    likely_g - billed_g AS unbilled_g
FROM weighed
LEFT JOIN medians USING (seller_id)
WHERE seller_id IS NOT NULL AND (estimated_weight_g > 15000 OR coalesce(estimated_weight_g, 0) = 0)
GROUP BY seller_id, weight_rule
