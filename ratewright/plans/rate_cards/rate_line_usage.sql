WITH lines AS (
    SELECT zone_code, rate_month, bucket_min_g, sla_min, sla_max, count(*) AS copies
    FROM rate_card
    GROUP BY ALL
),
compared AS (
    SELECT *,
        EXISTS (
            SELECT *
            FROM lines AS b
            WHERE b.zone_code = a.zone_code
                AND b.rate_month = a.rate_month
                AND b.bucket_min_g = a.bucket_min_g
                AND (b.sla_min <> a.sla_min OR b.sla_max <> a.sla_max)
                AND a.sla_min <= a.sla_max AND b.sla_min <= b.sla_max
                AND a.sla_min <= b.sla_max AND b.sla_min <= a.sla_max
        ) AS overlapping
    FROM lines AS a
)
SELECT r.*, count(tracking_id) AS matched_rows,
    count(*) FILTER (sla BETWEEN sla_min AND sla_max) AS in_band_rows
FROM compared AS r
LEFT JOIN $enriched_rows AS e
    ON r.zone_code = e.service_zone
    AND r.rate_month = e.rate_month
    AND r.bucket_min_g = e.bucket_min_g
GROUP BY ALL
