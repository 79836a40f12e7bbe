-- The actions for every alert, both against the incidents that are not done and against those open at its time.
-- Among the alerts that no tracked incident matches, one opens an incident unless an earlier one would match it.
WITH asked AS (
    SELECT alert_id, ts, coalesce(alert_name, 'Alert') AS summary,
        nullif(client_ip, '') AS client_ip, nullif(server_ip, '') AS server_ip, unnest([false, true]) AS at_alert_time
    FROM (SELECT DISTINCT * FROM alerts)
), on_tracked AS (
    SELECT at_alert_time, alert_id, issue_key
    FROM asked a JOIN incidents i ON i.summary = a.summary
    WHERE project = 'IT'
        AND if(at_alert_time, created <= ts AND (status_category <> 'Done' OR closed_at > ts), status_category <> 'Done')
        AND (a.client_ip IS NULL OR a.client_ip = nullif(i.client_ip, '-'))
        AND (a.server_ip IS NULL OR a.server_ip = nullif(i.server_ip, '-'))
), covered AS (
    SELECT a.at_alert_time, a.alert_id, e.alert_id AS earlier_id
    FROM asked a JOIN (FROM asked ANTI JOIN on_tracked USING (at_alert_time, alert_id)) e USING (at_alert_time, summary)
    WHERE e.alert_id < a.alert_id
        AND (a.client_ip IS NULL OR a.client_ip = nullif(e.client_ip, '-'))
        AND (a.server_ip IS NULL OR a.server_ip = nullif(e.server_ip, '-'))
), openers AS (
    SELECT at_alert_time, alert_id FROM asked
    ANTI JOIN on_tracked USING (at_alert_time, alert_id)
    ANTI JOIN covered USING (at_alert_time, alert_id)
)
SELECT at_alert_time, alert_id, 'NEW-' || alert_id AS issue_key, 'open' AS action FROM openers
UNION ALL
SELECT *, 'comment' FROM on_tracked
UNION ALL
SELECT c.at_alert_time, c.alert_id, 'NEW-' || earlier_id, 'comment'
FROM covered c JOIN openers o ON o.at_alert_time = c.at_alert_time AND o.alert_id = earlier_id
