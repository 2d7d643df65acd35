-- The verdict on every row of a flight file, and whether that file is still pending.
WITH judged AS (
    SELECT
        file_name,
        row_num,
        file_name NOT IN (SELECT file_name FROM load_runs WHERE source = 'flights' AND status = 'completed') AS pending,
        concat_ws(',', coalesce(flightdate, 'nan'), coalesce(reporting_airline, 'nan'), coalesce(origin, 'nan'),
            coalesce(dest, 'nan')) AS raw_data,
        nullif(concat_ws('; ',
            if(origin IN (SELECT airport_code FROM airports), NULL,
                'Unknown origin airport: ' || coalesce(origin, 'nan')),
            if(dest IN (SELECT airport_code FROM airports), NULL,
                'Unknown dest airport: ' || coalesce(dest, 'nan')),
            if(reporting_airline IN (SELECT carrier_code FROM carriers), NULL,
                'Unknown carrier: ' || coalesce(reporting_airline, 'nan')),
            if(flight_date IS NOT NULL, NULL, 'Unknown date: ' || coalesce(flightdate, 'nan'))
        ), '') AS rejection_reason
    FROM v_feed_strings JOIN v_deliveries USING (file_name, row_num)
)
SELECT *, rejection_reason IS NULL AS accepted FROM judged
