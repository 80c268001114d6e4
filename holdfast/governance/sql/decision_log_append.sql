-- uses: request_objects
SELECT
    trim(j ->> 'record_id') AS record_id,
    received_at AS decision_ts,
    try_cast(regexp_extract(trim(j ->> 'cycle_date'), '^\d{4}-\d\d-\d\d$') AS DATE) AS cycle_date,
    trim(j ->> 'decision_type') AS decision_type,
    trim(j ->> 'agent_decision') AS agent_decision,
    trim(j ->> 'rationale') AS rationale
FROM request_objects
WHERE endpoint = 'agent_decision' AND record_id <> '' AND cycle_date IS NOT NULL
    AND decision_type <> '' AND agent_decision <> '' AND rationale <> ''
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY received_at, request_id) = 1
