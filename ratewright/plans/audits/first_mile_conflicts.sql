WITH eligible AS (
    SELECT *, coalesce(seller_type = 'Non-FA', false) AS charged,
        coalesce(fa_flag = 0, false) AS labelled
    FROM $rated_lines
    WHERE has_first_mile
)
SELECT seller_id, origin_ts::DATE AS origin_date,
    CASE
        WHEN NOT labelled THEN 'charged_unlabelled'
        WHEN NOT charged THEN 'labelled_uncharged'
        ELSE 'exactly_300'
    END AS conflict,
    count(DISTINCT tracking_id) AS parcels,
    coalesce(sum(first_mile_revenue), 0)::DOUBLE AS first_mile_revenue
FROM eligible
WHERE charged <> labelled OR (charged AND daily_volume = 300)
GROUP BY ALL
