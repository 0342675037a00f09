WITH legs AS (
    SELECT *, row_number() OVER () AS row_id,
        CASE priority[1:3]
            WHEN 'SDD' THEN 4
            WHEN 'NDD' THEN if(air_flag = 1, 3, 2)
            ELSE 1
        END AS due
    FROM $enriched_rows
    WHERE carrier = 'FSD' AND shipment_type NOT IN ('rvp', 'merchant_return')
        AND status NOT IN ('pickup_leg_complete', 'pickup_leg_completed')
),
lines AS (
    SELECT row_id, tracking_id, service_zone, e.bucket_min_g, priority, due, sla, zone_code,
        sla BETWEEN sla_min AND sla_max AS in_band,
        [forward_rate, ndd_charge, ndd_charge_air, sdd_charge][due] AS rate
    FROM legs AS e
    LEFT JOIN rate_card AS r
        ON r.zone_code = e.service_zone
        AND r.rate_month = e.rate_month
        AND r.bucket_min_g = e.bucket_min_g
),
judged AS (
    SELECT tracking_id, service_zone, bucket_min_g, due,
        CASE
            WHEN priority = 'Economy' THEN 'economy'
            WHEN due = 1 AND priority <> 'Normal' THEN 'unknown_priority'
            WHEN max(rate) FILTER (in_band) IS NOT NULL THEN NULL
            WHEN sla IS NULL THEN 'no_sla'
            WHEN max(zone_code) IS NULL THEN 'no_line'
            WHEN bool_or(in_band) THEN 'null_rate'
            ELSE 'no_band'
        END AS cause
    FROM lines
    GROUP BY row_id, tracking_id, service_zone, bucket_min_g, priority, due, sla
),
usual AS (
    SELECT zone_code AS service_zone, bucket_min_g,
        [avg(forward_rate), avg(ndd_charge), avg(ndd_charge_air), avg(sdd_charge)] AS rates
    FROM rate_card
    GROUP BY ALL
),
unbilled AS (
    SELECT service_zone, cause, rates[due]::DOUBLE AS usual_rate
    FROM judged
    LEFT JOIN usual USING (service_zone, bucket_min_g)
    QUALIFY bool_and(cause IS NOT NULL) OVER (PARTITION BY tracking_id)
        AND row_number() OVER (
            PARTITION BY tracking_id
            ORDER BY bucket_min_g DESC, service_zone DESC, cause DESC, usual_rate DESC NULLS LAST
        ) = 1
)
SELECT service_zone, cause, count(*) AS legs, count(usual_rate) AS valued_legs,
    coalesce(fsum(usual_rate), 0) AS estimated_revenue
FROM unbilled
GROUP BY ALL
