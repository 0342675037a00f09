WITH bookings AS (
    SELECT seller_id, tracking_id, date_trunc('week', created_ts)::DATE AS booked_week,
        min(booked_week) OVER (PARTITION BY seller_id) AS cohort_week
    FROM $billable_shipments
    WHERE seller_id IS NOT NULL AND created_ts IS NOT NULL
),
sizes AS (
    SELECT cohort_week, count(DISTINCT seller_id) AS cohort_sellers FROM bookings GROUP BY ALL
)
SELECT cohort_week, ((booked_week - cohort_week) // 7)::INT AS weeks_since, cohort_sellers,
    count(DISTINCT seller_id) AS active_sellers, count(DISTINCT tracking_id) AS parcels,
    active_sellers / cohort_sellers AS retention
FROM bookings
JOIN sizes USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_sellers
