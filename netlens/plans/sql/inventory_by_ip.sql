-- uses: inventory_sync
SELECT * EXCLUDE (hostid) FROM inventory_sync
WHERE ip <> ''
QUALIFY row_number() OVER (PARTITION BY ip ORDER BY hostid) = 1
