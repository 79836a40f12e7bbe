SELECT hostid, unnest(interfaces, recursive := true) FROM mon_hosts
