WITH numbered AS (
    SELECT *, row_number() OVER () AS row_id FROM $enriched_rows WHERE carrier = 'FSD'
),
matches AS (
    SELECT row_id, tracking_id, service_zone, e.rate_month, e.bucket_min_g, sla,
        count(zone_code) AS lines,
        count(*) FILTER (sla BETWEEN sla_min AND sla_max) AS bands,
        count(forward_rate) FILTER (sla BETWEEN sla_min AND sla_max) AS rates
    FROM numbered AS e
    LEFT JOIN rate_card AS r
        ON r.zone_code = e.service_zone
        AND r.rate_month = e.rate_month
        AND r.bucket_min_g = e.bucket_min_g
    GROUP BY ALL
)
SELECT service_zone, rate_month, bucket_min_g,
    CASE
        WHEN lines = 0 THEN 'no_line'
        WHEN sla IS NULL THEN 'no_sla'
        WHEN bands = 0 THEN 'no_band'
        WHEN bands > 1 THEN 'several_bands'
        WHEN rates = 0 THEN 'null_rate'
    END AS reason,
    count(*) AS affected_rows, count(DISTINCT tracking_id) AS parcels
FROM matches
WHERE reason IS NOT NULL
GROUP BY ALL
