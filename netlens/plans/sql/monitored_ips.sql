-- uses: host_interfaces
SELECT DISTINCT ip AS host_ip FROM host_interfaces WHERE main = '1' AND ip <> ''
