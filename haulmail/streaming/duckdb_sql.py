"""DuckDB reference queries for cross-checking final streaming results under default settings."""

_EVENTS_CTE = """
WITH events AS (
    SELECT DISTINCT ON (event_id)
        *,
        CASE
            WHEN time_sent_utc IS NULL THEN 'no_sent_time'
            WHEN sender IS NULL THEN 'no_sender'
            WHEN contains(lower(sender), 'noreply') THEN 'automated'
            WHEN contains(lower(classification), 'tracking') IS NOT TRUE THEN 'other_topic'
            WHEN coalesce(list_count(recipients), 0) = 0 THEN 'no_recipient'
            ELSE 'accepted'
        END AS status,
        [lower(a[strpos(a, '@') + 1:]) = 'internal.example' FOR a IN [sender] || recipients] AS own,
        CASE
            WHEN status <> 'accepted' THEN NULL
            WHEN NOT own[1] THEN 'inbound'
            WHEN list_bool_and(own) THEN 'internal'
            ELSE 'outbound'
        END AS direction
    FROM email_events
)"""

EVENT_STATUSES = f"""{_EVENTS_CTE}
SELECT
    event_id, message_id, conversation_id,
    make_timestamp(epoch_us(time_sent_utc))::DATE AS sent_date, status, direction
FROM events"""

HOURLY_VOLUME = f"""{_EVENTS_CTE}
SELECT
    to_timestamp(floor(epoch(time_sent_utc) / 3600) * 3600) AS hour_start,
    direction,
    count(*) AS notifications,
    count(DISTINCT message_id) AS messages,
    count(*) FILTER (time_received_utc > time_sent_utc + INTERVAL 1 HOUR) AS late_notifications
FROM events
WHERE status = 'accepted'
GROUP BY ALL"""

UNANSWERED_REQUESTS = f"""{_EVENTS_CTE},
requests AS (
    SELECT
        conversation_id, message_id, min(time_sent_utc) AS time_sent_utc,
        min(time_sent_utc) + INTERVAL 4 HOUR AS deadline_utc
    FROM events
    WHERE direction = 'outbound'
    GROUP BY ALL
)
FROM requests
WHERE deadline_utc <= (SELECT max(time_sent_utc) FROM events WHERE status = 'accepted')
    AND NOT EXISTS (
        FROM events AS reply
        WHERE direction = 'inbound'
            AND reply.conversation_id = requests.conversation_id
            AND reply.time_sent_utc > requests.time_sent_utc
            AND reply.time_sent_utc <= deadline_utc
    )"""
