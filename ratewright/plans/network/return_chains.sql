WITH RECURSIVE named AS (
    SELECT * FROM shipment WHERE length(tracking_id) >= 6 AND tracking_id <> 'not_assigned'
),
parcels AS (
    SELECT tracking_id,
        min(merchant_ref)
            FILTER (merchant_ref <> tracking_id AND merchant_ref IN (SELECT tracking_id FROM named))
            AS parent
    FROM named
    GROUP BY tracking_id
),
descent AS (
    SELECT tracking_id, tracking_id AS root_id, 0 AS depth FROM parcels WHERE parent IS NULL
    UNION ALL
    SELECT child.tracking_id, root_id, depth + 1
    FROM descent
    JOIN parcels AS child ON child.parent = descent.tracking_id
)
SELECT tracking_id, root_id, depth,
    nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS chain_size, root_id IS NULL AS looped
FROM parcels
LEFT JOIN descent USING (tracking_id)
