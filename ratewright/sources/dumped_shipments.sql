-- The shipments of the dump lines that have no problem.
WITH fields AS (
    SELECT [nullif(field, '\N') FOR field IN string_split(line, chr(9))] AS f FROM shipment_export
)
SELECT f[1] AS tracking_id, f[2] AS carrier, TRY_CAST(f[3] AS BIGINT) AS seller_id,
    f[4] AS seller_type, TRY_CAST(f[5] AS INT) AS fa_flag, f[6] AS shipment_type,
    f[7] AS reverse_type, f[8] AS status, f[9] AS priority, f[10] AS payment_type,
    f[11] AS payment_mode, TRY_CAST(f[12] AS DECIMAL(18, 4)) AS shipment_value,
    f[13] AS fin_zone, f[14] AS zone_flag,
    TRY_CAST(f[15] AS BIGINT) AS source_pin, TRY_CAST(f[16] AS BIGINT) AS dest_pin,
    TRY_CAST(f[17] AS TIMESTAMP) AS created_ts, TRY_CAST(f[18] AS TIMESTAMP) AS received_ts,
    TRY_CAST(f[19] AS TIMESTAMP) AS dispatch_ts, TRY_CAST(f[20] AS TIMESTAMP) AS delivered_ts,
    TRY_CAST(f[21] AS TIMESTAMP) AS promise_ts, TRY_CAST(f[22] AS TIMESTAMP) AS origin_ts
FROM fields
WHERE len(f) = 22
    AND list_bool_and([
        text IS NULL OR text SIMILAR TO '-?[0-9]+' AND TRY_CAST(text AS BIGINT) IS NOT NULL
        FOR text IN [f[3], f[5], f[15], f[16]]
    ])
    AND (f[5] IS NULL OR fa_flag IS NOT NULL)
    AND (f[12] IS NULL OR f[12] SIMILAR TO '-?[0-9]{1,14}(\.[0-9]{1,4})?')
    AND list_bool_and([
        text IS NOT DISTINCT FROM strftime(TRY_CAST(text AS TIMESTAMP), '%Y-%m-%d %H:%M:%S')
            AND coalesce(len(text) = 19 AND text >= '0001', true)
        FOR text IN f[17:22]
    ])
