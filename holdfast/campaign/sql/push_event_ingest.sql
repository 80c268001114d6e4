-- uses: request_objects
WITH lists AS (
    SELECT
        request_id,
        CASE WHEN json_type(j -> 'events') = 'ARRAY' THEN j -> '$.events[*]'
            WHEN (j ->> 'events') IS NULL AND trim(j ->> 'event') <> '' THEN [j] END AS events
    FROM request_objects WHERE endpoint = 'push_events'
), callbacks AS (
    SELECT
        request_id,
        event_index,
        [trim(v) FOR v IN (e ->> ['external_user_id', 'customer_unique_id', 'external_id']) IF trim(v) <> ''][1]
            AS customer_unique_id,
        lower([trim(v) FOR v IN (e ->> ['event', 'event_type']) IF trim(v) <> ''][1]) AS event_type,
        [trim(v) FOR v IN (e ->> ['event_time', 'occurred_at', 'timestamp']) IF trim(v) <> ''][1] AS written,
        [trim(v) FOR v IN (e ->> ['notification_id', 'id', 'provider_message_id']) IF trim(v) <> ''][1]
            AS provider_message_id,
        coalesce(nullif(trim(e ->> 'run_date_tag'), ''), '20260530') AS run_date_tag
    FROM (
        SELECT request_id, unnest(events) AS e, (generate_subscripts(events, 1) - 1)::INT AS event_index
        FROM lists
    )
), timed AS (
    SELECT
        request_id, event_index, customer_unique_id, event_type,
        CASE WHEN regexp_full_match(written,
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?')
            THEN try_cast(written[1:19] AS TIMESTAMP) - to_minutes(
                CASE written[-6] WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
                * coalesce(try_cast(written[-5:-4] AS INT) * 60 + try_cast(written[-2:] AS INT), 0))
        END AS event_ts,
        provider_message_id, run_date_tag, 'push' AS channel
    FROM callbacks
)
SELECT *
FROM timed ANTI JOIN retention_events USING (provider_message_id, event_type, event_ts)
WHERE request_id NOT IN (
    SELECT request_id FROM timed WHERE customer_unique_id IS NULL OR event_type IS NULL OR event_ts IS NULL)
QUALIFY provider_message_id IS NULL OR row_number()
    OVER (PARTITION BY provider_message_id, event_type, event_ts ORDER BY request_id, event_index) = 1
