WITH marked AS (
    SELECT *, row_number() OVER in_order AS place,
        count(*) OVER (PARTITION BY tracking_id) AS places,
        op = 'delete'
            OR lag(op, 1, 'delete') OVER in_order = 'delete'
            OR lag(status) OVER in_order IS DISTINCT FROM status AS turns
    FROM $one_change_per_moment
    WINDOW in_order AS (PARTITION BY tracking_id ORDER BY change_ts)
)
SELECT tracking_id, change_ts AS valid_from, lead(change_ts) OVER in_order AS valid_to, status,
    coalesce(lead(place) OVER in_order, places + 1) - place AS changes
FROM marked
WHERE turns
WINDOW in_order AS (PARTITION BY tracking_id ORDER BY change_ts)
QUALIFY op <> 'delete'
