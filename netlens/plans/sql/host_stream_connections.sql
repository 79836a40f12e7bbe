-- uses: host_connection_counts
SELECT * FROM host_connection_counts
