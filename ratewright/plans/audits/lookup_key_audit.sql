WITH shipments AS $billable_shipments,
sought AS (
    SELECT 'weight' AS lookup, tracking_id AS key FROM shipments
    UNION ALL SELECT 'air', tracking_id FROM shipments
    UNION ALL SELECT 'source_pin', source_pin::TEXT FROM shipments
    UNION ALL SELECT 'dest_pin', dest_pin::TEXT FROM shipments
),
offered AS (
    SELECT 'weight' AS lookup, tracking_id AS key FROM weight_estimate
    UNION ALL SELECT 'air', tracking_id FROM $air_flags
    UNION ALL SELECT unnest(['source_pin', 'dest_pin']), pin::TEXT FROM geo
),
matches AS (
    SELECT lookup,
        (SELECT count(*) FROM offered AS o WHERE o.lookup = s.lookup AND o.key = s.key) AS found
    FROM sought AS s
),
orphans AS (SELECT * FROM offered ANTI JOIN sought USING (lookup, key))
SELECT lookup,
    count(*) FILTER (found = 0) AS unmatched_rows,
    count(*) FILTER (found = 1) AS single_rows,
    count(*) FILTER (found > 1) AS multiple_rows,
    coalesce(sum(found - 1) FILTER (found > 1), 0)::BIGINT AS extra_rows,
    (SELECT count(DISTINCT key) FROM orphans AS o WHERE o.lookup = names.lookup) AS orphan_keys
FROM (VALUES ('weight'), ('air'), ('source_pin'), ('dest_pin')) AS names (lookup)
LEFT JOIN matches USING (lookup)
GROUP BY names.lookup
