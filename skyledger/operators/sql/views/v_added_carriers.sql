-- The carriers that only the flight files know, with the registry number of their first row.
SELECT carrier_code, try_cast(trunc(n.dot_id_reporting_airline) AS INTEGER)::BIGINT AS dot_id
FROM v_deliveries JOIN v_feed_numbers n USING (file_name, row_num) ANTI JOIN carriers USING (carrier_code)
WHERE carrier_code <> ''
QUALIFY row_number() OVER (PARTITION BY carrier_code ORDER BY file_name, row_num) = 1
