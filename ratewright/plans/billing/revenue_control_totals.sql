SELECT 'source' AS stage, count(*) AS row_count, count(DISTINCT tracking_id) AS distinct_ids,
    NULL::DOUBLE AS freight
FROM shipment
UNION ALL
SELECT 'in_scope', count(*), count(DISTINCT tracking_id), NULL FROM $billable_shipments
UNION ALL
SELECT 'enriched', count(*), count(DISTINCT tracking_id), NULL FROM $enriched_rows
UNION ALL
SELECT 'rated', count(*), count(DISTINCT tracking_id),
    coalesce(sum(forward_rto_priority_revenue), 0)
FROM $rated_lines
UNION ALL
SELECT 'fact', count(*), count(DISTINCT tracking_id), coalesce(sum(freight), 0) FROM $exact_fact
