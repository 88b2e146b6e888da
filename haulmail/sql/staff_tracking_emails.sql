-- Tracking mail that staff sent in conversations of several messages.
-- Parameters are startdate, enddate, rundate, calendarstart and owndomain.
-- Days and hours are UTC in any session time zone.
WITH tracking AS (
    SELECT *
    FROM email_events
    WHERE time_sent_utc >= timestamp_seconds(unix_date(DATE(:startdate)) * 86400L)
        AND time_sent_utc < timestamp_seconds(unix_date(DATE(:enddate) + 1) * 86400L)
        AND contains(lower(classification), 'tracking')
        AND NOT contains(lower(sender), 'noreply')
        AND size(array_compact(recipients)) > 0
),

-- Mail from outside counts here, although only mail from staff is returned.
exchanges AS (
    SELECT conversation_id
    FROM tracking
    GROUP BY conversation_id
    HAVING min(message_id) <> max(message_id)
),

from_staff AS (
    SELECT *
    FROM tracking
    WHERE lower(substr(sender, instr(sender, '@') + 1)) = lower(:owndomain)
),

-- Copies of a message are merged on narrow rows. A hash stands in for the columns that must agree;
-- it skips nulls, which the JSON text tells from empty values.
merged AS (
    SELECT conversation_id, min(event_id) AS event_id, sort_array(collect_set(address)) AS recipient
    FROM (
        SELECT
            event_id, message_id, conversation_id, recipients,
            xxhash64(
                time_sent_utc, sender, email_text, email_text IS NULL, time_received_utc,
                to_json(struct(subject, mailboxes, classification, categories))
            ) AS content
        FROM from_staff
    )
    LATERAL VIEW explode(recipients) AS address
    GROUP BY message_id, conversation_id, content
),

-- The rebalancing gives the join shuffles of its own, in which Spark can split a huge conversation.
chosen AS (
    SELECT event_id, recipient
    FROM merged
    JOIN (SELECT /*+ REBALANCE */ * FROM exchanges) USING (conversation_id)
),

-- The only shuffle of bodies. Each task drops its own redeliveries first.
delivered AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY message_id) AS delivery
    FROM from_staff
),

described AS (
    SELECT
        *,
        transform(recipient, address -> substr(address, instr(address, '@') + 1)) AS domains,
        floor(unix_seconds(time_sent_utc) / 3600) AS epoch_hour,
        date_from_unix_date(INT(floor(epoch_hour / 24))) AS sent_date
    FROM delivered
    JOIN chosen USING (event_id)
    WHERE delivery = 1
),

-- One row per day, which bounds the broadcast below.
calendar AS (
    SELECT
        calendar_date AS sent_date,
        monthstartdate,
        sum(
            CASE WHEN calendar_date >= DATE(:calendarstart) AND calendar_date < DATE(:rundate)
            THEN INT(workdayflag = 'TRUE') END
        ) OVER (PARTITION BY monthstartdate) AS workdays
    FROM dim_date
)

SELECT /*+ BROADCAST(calendar) */
    event_id,
    conversation_id,
    message_id,
    subject,
    email_text,
    sender,
    substr(sender, instr(sender, '@') + 1) AS sender_domain,
    1 AS sender_is_org,
    recipient,
    sort_array(array_distinct(domains)) AS recipient_domain,
    sort_array(array_distinct(transform(domains, d -> INT(lower(d) = lower(:owndomain)))))
        AS recipient_is_org,
    time_sent_utc,
    sent_date,
    INT(pmod(epoch_hour, 24)) AS sent_hour,
    time_received_utc,
    mailboxes,
    classification,
    categories,
    monthstartdate,
    workdays
FROM described
LEFT JOIN calendar USING (sent_date)
