-- Each monitored address's samples beside every slot that is close enough.
-- uses: monitored_ip_hosts, metric_samples_clean
SELECT * FROM (
    SELECT *, clock // 60 * 60 + unnest([-30, 30, 90]) AS slot
    FROM monitored_ip_hosts JOIN metric_samples_clean USING (hostid)
)
WHERE abs(clock - slot) <= 59
