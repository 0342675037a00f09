WITH shipment AS $stream_latest_state
SELECT zone_code, count(DISTINCT tracking_id) AS parcels, sum(freight)::DOUBLE AS freight,
    coalesce(sum(vas_revenue), 0)::DOUBLE AS vas
FROM $exact_fact
GROUP BY ALL
