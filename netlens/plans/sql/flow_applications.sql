-- uses: application_names
SELECT flow_id, server_ip, server_port, app_name
FROM flows LEFT JOIN application_names ON app_ip = server_ip AND app_port = server_port::TEXT
