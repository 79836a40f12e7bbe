-- uses: metric_minute_align
SELECT * FROM metric_minute_align WHERE response_time + cpu_load + memory_usage + packet_loss IS NOT NULL
