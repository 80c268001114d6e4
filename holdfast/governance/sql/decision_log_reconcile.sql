-- uses: decision_log_append
WITH sent AS (
    SELECT
        request_id,
        received_at,
        trim(j ->> 'human_decision') AS human_decision,
        nullif(trim(j ->> 'record_id'), '') AS named_record,
        trim(j ->> 'cycle_date') AS named_cycle
    FROM request_objects WHERE endpoint = 'human_decision' AND human_decision <> ''
), targeted AS (
    SELECT sent.*, record_id
    FROM sent JOIN decision_log_append
        ON decision_ts <= received_at
        AND if(named_record IS NULL, cycle_date::VARCHAR = named_cycle, record_id = named_record)
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY decision_ts DESC, record_id DESC) = 1
), standing AS (
    SELECT record_id, last(human_decision ORDER BY received_at, request_id) AS human_decision
    FROM targeted GROUP BY record_id
)
SELECT
    record_id, cycle_date, decision_type, agent_decision, human_decision,
    human_decision = agent_decision AS is_match,
    CASE
        WHEN human_decision IS NULL THEN 'pending'
        WHEN is_match THEN 'match'
        WHEN least(lower(agent_decision), lower(human_decision)) = 'dispatch_confirm'
            AND greatest(lower(agent_decision), lower(human_decision)) IN ('skip', 'escalation')
            THEN 'critical_divergence'
        ELSE 'divergence'
    END AS cycle_state
FROM decision_log_append LEFT JOIN standing USING (record_id)
