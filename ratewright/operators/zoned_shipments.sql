-- Adds to the rows of `shipments`, which the enclosing statement defines.
WITH places AS (
    SELECT *,
        -- The metro cities and the remote states of the tariff.
        city IN (
            'CHENNAI', 'MUMBAI', 'NEW DELHI', 'KOLKATA', 'BANGALORE', 'HYDERABAD', 'AHMEDABAD',
            'PUNE'
        ) AS is_metro,
        state IN (
            'SIKKIM', 'ASSAM', 'MANIPUR', 'MEGHALAYA', 'MIZORAM', 'ARUNACHAL PRADESH', 'NAGALAND',
            'TRIPURA', 'JAMMU AND KASHMIR'
        ) AS is_remote
    FROM geo
),
ends AS (
    SELECT *, if(shipment_type = 'rvp', [dest_pin, source_pin], [source_pin, dest_pin]) AS pins
    FROM $timed_shipments
)
SELECT ends.*,
    a.pin_key AS source_pin_key, a.city AS source_city,
    b.pin_key AS dest_pin_key, b.city AS dest_city, b.state AS dest_state, b.zone AS dest_zone,
    CASE
        WHEN fin_zone = 'INTRACITY' THEN 'LOCAL'
        WHEN fin_zone IN ('Missing', 'INTRAZONE') THEN 'ZONAL'
        WHEN a.is_metro AND b.is_metro AND a.city <> b.city
            THEN if(sla <= 3, 'METRO_EXPRESS', 'METRO_NONEXPRESS')
        WHEN b.is_remote THEN 'JK_NE'
        WHEN zone_flag = 'ROI' AND b.zone IN ('SOUTH', 'WEST')
            THEN if(sla <= 3, 'ROI_EXPRESS', 'ROI_STANDARD')
        ELSE 'ROI_BLENDED'
    END AS service_zone
FROM ends
LEFT JOIN places AS a ON a.pin = pins[1]
LEFT JOIN places AS b ON b.pin = pins[2]
