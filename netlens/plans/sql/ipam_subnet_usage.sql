-- uses: subnet_occupancy
SELECT pos, cidr, high - low + 1 AS capacity, len(in_use) AS used, capacity - used AS free,
    100 * used / capacity AS used_percent
FROM subnet_occupancy
