SELECT itemid, hostid, CASE split_part(key_, '[', 1)
    WHEN 'system.cpu.load' THEN 'cpu_load' WHEN 'system.cpu.util' THEN 'cpu_load'
    WHEN 'vm.memory.util' THEN 'memory_usage' WHEN 'icmppingloss' THEN 'packet_loss'
    WHEN 'icmppingsec' THEN 'response_time' END AS metric
FROM mon_items
WHERE metric IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY hostid, split_part(key_, '[', 1) ORDER BY name DESC, itemid DESC) = 1
