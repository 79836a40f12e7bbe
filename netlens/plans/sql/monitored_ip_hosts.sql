-- uses: monitored_ips
SELECT ip, hostid, coalesce(inventory.name, '') AS hostname
FROM (SELECT ip, min(hostid) AS hostid FROM host_interfaces WHERE ip IN (FROM monitored_ips) GROUP BY ip)
JOIN mon_hosts USING (hostid)
