-- uses: usable_actions
WITH sends AS (
    SELECT *, executed_at - INTERVAL 3 HOUR AS local_ts
    FROM usable_actions WHERE execution_status = 'sent' AND NOT holdout
), blocked AS (
    SELECT a.id
    FROM sends a JOIN retention_events e USING (customer_unique_id)
    WHERE lower(event_type) IN ('opt_out', 'opt_in') AND event_ts < executed_at
        AND (e.channel = 'all'
            OR if(a.channel = 'email_push', e.channel IN ('email', 'push'), e.channel = a.channel))
    GROUP BY a.id, e.channel
    HAVING first(lower(event_type) ORDER BY event_ts DESC, e.id DESC) = 'opt_out'
)
SELECT
    id AS action_id,
    risk_tier,
    local_ts::DATE AS local_date,
    hour(local_ts) NOT BETWEEN 9 AND 19 AS outside_window,
    id IN (SELECT id FROM blocked) AS opted_out,
    row_number() OVER (PARTITION BY local_ts::DATE, risk_tier ORDER BY executed_at, id) AS send_no,
    send_no > CASE risk_tier WHEN 'HIGH' THEN 600 WHEN 'MEDIUM' THEN 1200 ELSE 2000 END AS over_cap
FROM sends
