-- uses: incident_actions
SELECT alert_id, issue_key, action FROM incident_actions WHERE at_alert_time
