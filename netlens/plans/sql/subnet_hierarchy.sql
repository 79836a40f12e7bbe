-- uses: lookup_networks
WITH networks AS (
    SELECT DISTINCT network, len, low, high FROM lookup_networks
), nesting AS (
    SELECT n.network, a.network AS ancestor, a.len
    FROM networks n LEFT JOIN networks a ON a.low <= n.low AND n.high <= a.high AND a.len < n.len
), tree AS (
    SELECT network, arg_max(ancestor, len) AS parent, count(ancestor)::INT AS depth FROM nesting GROUP BY network
)
SELECT *, (SELECT count(*) FROM tree WHERE parent = t.network) AS children,
    (SELECT count(*) FROM nesting WHERE ancestor = t.network) AS descendants
FROM tree t
