WITH days AS (
    SELECT service_zone, start_ts, forward_rto_priority_revenue::DOUBLE / (sla + 1) AS share,
        start_ts::DATE + unnest(range(sla + 1))::INT AS day
    FROM $rated_lines
    WHERE forward_rto_priority_revenue <> 0
)
SELECT service_zone, strftime(start_ts, '%Y%m')::INT AS booked_month,
    strftime(day, '%Y%m')::INT AS earned_month, fsum(share) AS amount
FROM days
GROUP BY ALL
