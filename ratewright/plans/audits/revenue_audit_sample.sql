WITH parcels AS (
    SELECT tracking_id, sum(freight) AS amount FROM $exact_fact GROUP BY ALL HAVING amount > 0
),
laid_out AS (SELECT *, sum(amount) OVER (ORDER BY tracking_id) AS running FROM parcels),
points AS (SELECT unnest(range(1, 1000, 2)) * sum(amount) * 0.001 AS point FROM parcels)
SELECT tracking_id, amount::DOUBLE AS freight, running::DOUBLE AS cumulative_freight,
    count(*)::INT AS hits
FROM laid_out
JOIN points ON point > running - amount AND point <= running
GROUP BY ALL
