SELECT DISTINCT alert_id, 'https://console.example/alerts?q=' || url_encode('id = "' || alert_id || '"') AS alert_url,
    'https://console.example/alerts?q=' || url_encode(concat(
        'alertName = "', alert_name, '"',
        ' and clientIp = "' || nullif(client_ip, '') || '"',
        ' and serverIp = "' || nullif(server_ip, '') || '"')) AS related_url
FROM alerts
