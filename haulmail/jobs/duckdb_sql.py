"""Independent DuckDB SQL implementations of batch jobs, using the default settings.

The queries cross-check job results on tables that fit on one machine. Text-search jobs are not
covered because DuckDB supports neither HTML character references nor Unicode word boundaries.
"""

_EXTRACT_CTES = """
WITH tracking AS (
    SELECT *, make_timestamp(epoch_us(time_sent_utc)) AS sent
    FROM email_events
    WHERE sent::DATE BETWEEN '2026-01-01' AND '2026-05-11'
        AND lower(sender) NOT LIKE '%noreply%'
        AND lower(classification) LIKE '%tracking%'
        AND list_count(recipients) > 0
),
merged AS (
    SELECT
        * EXCLUDE (event_id, recipients),
        min(event_id) AS event_id,
        list_sort(list_distinct(flatten(list(recipients)))) AS recipient
    FROM tracking
    WHERE conversation_id IN (
        SELECT conversation_id FROM tracking GROUP BY 1 HAVING count(DISTINCT message_id) > 1
    )
    GROUP BY ALL
),
months AS (
    SELECT
        monthstartdate,
        (sum((workdayflag = 'TRUE')::INT) FILTER (
            calendar_date BETWEEN '2024-01-01' AND '2026-05-11'
        ))::BIGINT AS workdays
    FROM dim_date
    GROUP BY 1
),
emails AS (
    SELECT
        event_id, conversation_id, message_id, subject, email_text, sender,
        sender[strpos(sender, '@') + 1:] AS sender_domain,
        (lower(sender_domain) = 'internal.example')::INT AS sender_is_org,
        recipient,
        list_sort(list_distinct([a[strpos(a, '@') + 1:] FOR a IN recipient])) AS recipient_domain,
        list_sort(list_distinct([(lower(d) = 'internal.example')::INT FOR d IN recipient_domain]))
            AS recipient_is_org,
        time_sent_utc, sent::DATE AS sent_date, hour(sent)::INT AS sent_hour, time_received_utc,
        mailboxes, classification, categories, monthstartdate, workdays
    FROM merged
    LEFT JOIN (dim_date JOIN months USING (monthstartdate)) ON calendar_date = sent::DATE
)"""

_MESSAGE_CTES = rf"""{_EXTRACT_CTES},
chosen AS (
    SELECT DISTINCT ON (message_id)
        *,
        CASE WHEN sender_is_org = 0 THEN 'inbound' WHEN recipient_is_org = [1] THEN 'internal'
            ELSE 'outbound' END AS direction,
        [lower(regexp_replace(d, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
            FOR d IN recipient_domain IF d <> ''] AS tidy_domains,
        direction = 'outbound' AND NOT list_has_all(['internal.example'], tidy_domains)
            AS is_outreach
    FROM emails
    ORDER BY time_sent_utc, event_id
),
messages AS (
    SELECT
        *,
        min(time_sent_utc) FILTER (is_outreach) OVER (PARTITION BY conversation_id)
            AS first_outreach_utc,
        is_outreach AND time_sent_utc = first_outreach_utc AS is_first_outreach,
        direction <> 'internal' AND time_sent_utc <= first_outreach_utc AS is_opening
    FROM chosen
)"""

_STAFF_CTES = f"""{_MESSAGE_CTES},
workers AS (
    SELECT *, seven_letter || email_address[greatest(strpos(email_address, '@'), 1):] AS mailbox
    FROM worker JOIN dim_branch USING (branchcode)
    WHERE email_address IS NOT NULL
),
latest_workers AS (SELECT DISTINCT ON (email_address) * FROM workers ORDER BY worker_id DESC),
boxes AS (
    SELECT
        box.mailbox_name,
        if(box.mailbox_name IN (SELECT mailbox FROM workers), 'Individual', 'Shared')
            AS mailbox_type,
        count(DISTINCT message_id) AS messages
    FROM (SELECT message_id, unnest(mailboxes) AS box FROM email_events)
    WHERE box.mailbox_id IS NOT NULL AND box.mailbox_name IS NOT NULL
    GROUP BY 1, 2
)"""

_REFERENCE_CTES = """
WITH RECURSIVE carriers AS (
    SELECT partycode AS carrier_code, party_name AS carrier_name
    FROM party JOIN party_type USING (partytypeid)
    WHERE type_description = 'Carriers' AND partycode IS NOT NULL
),
bookings AS (
    SELECT load_num AS loadnumber, carrier_code
    FROM load_book SEMI JOIN carriers USING (carrier_code)
    WHERE truckload_flag AND NOT bounced AND load_num IS NOT NULL
),
links AS (
    SELECT loadnumber, ordernumber, orderpartyid, partycode, party_name AS partyname
    FROM (FROM activity WHERE is_deleted = 0)
    JOIN (FROM customer_order WHERE is_deleted = 0) ON customerordernumber = ordernumber
    JOIN (FROM order_party WHERE is_deleted = 0) USING (customerorderid)
    JOIN (FROM party WHERE is_deleted = 0) USING (partynumber)
    WHERE createdatetime >= '2026-01-01 00:00:00+00' AND starts_with(partycode, 'C')
),
numbers AS (
    SELECT loadnumber, partycode, partyname, unnest([loadnumber, ordernumber])::VARCHAR AS refnum
    FROM links
    UNION
    SELECT loadnumber, partycode, partyname, ref_value
    FROM links JOIN reference_number ON foreignid = orderpartyid
    WHERE entityid = 2 AND is_deleted = 0
),
load_references AS (
    SELECT loadnumber, partycode, partyname, refnum, carrier_code, carrier_name
    FROM numbers JOIN bookings USING (loadnumber) JOIN carriers USING (carrier_code)
    WHERE loadnumber IN (
        SELECT loadnumber FROM bookings GROUP BY 1 HAVING count(DISTINCT carrier_code) = 1
    )
)"""

TRACKING_EMAILS = f"{_EXTRACT_CTES} FROM emails"

STAFF_TRACKING_EMAILS = f"{TRACKING_EMAILS} WHERE sender_is_org = 1"

EMAILS_WITHOUT_LINE_FEEDS = f"""{_EXTRACT_CTES}
SELECT
    event_id,
    replace(coalesce(COLUMNS([
        'conversation_id', 'message_id', 'subject', 'email_text', 'sender', 'sender_domain',
        'classification'
    ]), ''), chr(10), ''),
    time_sent_utc
FROM emails"""

REPEATED_MESSAGES = f"""{_EXTRACT_CTES}
SELECT
    message_id, count(*) AS row_count, count(DISTINCT conversation_id) AS conversation_count,
    count(DISTINCT [classification]) AS classification_count,
    count(DISTINCT [mailboxes]) AS mailbox_list_count
FROM emails
GROUP BY 1
HAVING row_count > 1"""

LONGEST_CONVERSATIONS = f"""{_EXTRACT_CTES}
SELECT
    row_number() OVER (ORDER BY count(DISTINCT message_id) DESC, conversation_id)::INT AS rank_no,
    conversation_id, count(DISTINCT message_id) AS messages,
    min(time_sent_utc) AS first_sent_utc, max(time_sent_utc) AS last_sent_utc
FROM emails
GROUP BY conversation_id
QUALIFY rank_no <= 25"""

OPENING_MESSAGES = f"""{_MESSAGE_CTES}
SELECT message_id, conversation_id, time_sent_utc, direction, is_first_outreach, first_outreach_utc
FROM messages
WHERE is_opening"""

FILTER_FUNNEL = f"""{_MESSAGE_CTES},
stages (stage_no, stage, messages, conversations) AS (
    SELECT 1, 'all', count(*), count(DISTINCT conversation_id) FROM messages
    UNION ALL SELECT 2, 'not_internal', count(*), count(DISTINCT conversation_id)
        FROM messages WHERE direction <> 'internal'
    UNION ALL SELECT 3, 'up_to_first_outreach', count(*), count(DISTINCT conversation_id)
        FROM messages WHERE is_opening
    UNION ALL SELECT 4, 'staff_senders', count(*), count(DISTINCT conversation_id)
        FROM messages WHERE is_opening AND direction = 'outbound'
)
SELECT
    *,
    lag(messages, 1, messages) OVER in_order - messages AS removed,
    100 * messages / nullif(lag(messages, 1, messages) OVER in_order, 0) AS step_retention_pct,
    100 * messages / nullif(first(messages) OVER in_order, 0) AS total_retention_pct
FROM stages
WINDOW in_order AS (ORDER BY stage_no)"""

STAFF_MESSAGES_PER_OPENING = f"""{_MESSAGE_CTES},
counts AS (
    SELECT count(*) AS messages_per_conversation
    FROM messages
    WHERE is_opening AND direction = 'outbound'
    GROUP BY conversation_id
)
SELECT *, count(*) AS conversations, 100 * count(*) / (SELECT count(*) FROM counts) AS share_pct
FROM counts
GROUP BY 1"""

DOMAINS_BY_SENDER_TYPE = f"""{_MESSAGE_CTES}
SELECT
    domain_name,
    count(*) FILTER (direction = 'outbound') AS outbound_messages,
    count(*) FILTER (direction = 'inbound') AS inbound_messages,
    outbound_messages > 0 AND inbound_messages > 0 AS in_both
FROM (SELECT direction, unnest(list_distinct(tidy_domains)) AS domain_name FROM messages)
WHERE domain_name NOT IN ('', 'internal.example')
GROUP BY 1"""

MAILBOX_TYPES = f"{_STAFF_CTES} FROM boxes"

WORKERS_PER_MESSAGE = f"""{_STAFF_CTES},
received AS (
    SELECT message_id, list(DISTINCT seven_letter ORDER BY seven_letter) AS logins
    FROM (SELECT message_id, unnest(recipient) AS email_address FROM messages)
    JOIN latest_workers USING (email_address)
    GROUP BY 1
)
SELECT
    message_id, seven_letter AS sender_seven_letter, job_category, branchcode, rollupbranchname,
    coalesce(logins, []) AS recipient_seven_letters,
    coalesce(mailbox_type, 'Shared') AS sender_mailbox_type
FROM messages
LEFT JOIN received USING (message_id)
LEFT JOIN latest_workers ON email_address = sender
LEFT JOIN boxes ON mailbox_name = mailbox"""

BRANCH_WORKLOAD = f"""{_STAFF_CTES}
SELECT
    coalesce(branchcode, 'NO_BRANCH') AS branchcode,
    date_trunc('month', sent_date)::DATE AS month_start,
    count(*) AS messages,
    count(*) FILTER (is_first_outreach) AS first_outreaches,
    count(DISTINCT lower(sender)) AS senders,
    coalesce(max(months.workdays), 0) AS workdays,
    count(*) / nullif(max(months.workdays), 0) AS messages_per_workday
FROM messages
LEFT JOIN latest_workers ON email_address = sender
LEFT JOIN months ON months.monthstartdate = date_trunc('month', sent_date)
WHERE direction = 'outbound'
GROUP BY 1, 2"""

QUARANTINED_EVENTS = """
SELECT
    event_id,
    message_id,
    list_sort(list_distinct([
        if(time_sent_utc IS NULL, 'no_sent_time', NULL),
        if(time_received_utc < time_sent_utc, 'received_before_sent', NULL),
        if(contains(sender, '@'), NULL, 'bad_sender'),
        if(list_count(recipients) > 0, NULL, 'no_recipient'),
        if(len([a FOR a IN recipients IF NOT contains(a, '@')]) > 0, 'bad_recipient', NULL),
        if(classification <> '', NULL, 'no_classification'),
        if(subject <> '' OR email_text <> '', NULL, 'no_content'),
        if(count(DISTINCT conversation_id) OVER copies > 1, 'conversation_conflict', NULL)
    ])) AS reasons,
    deliveries
FROM (SELECT *, count(*) AS deliveries FROM email_events GROUP BY ALL)
WINDOW copies AS (PARTITION BY message_id)
QUALIFY len(reasons) > 0"""

LATEST_MESSAGE_STATES = """
SELECT DISTINCT ON (message_id)
    message_id, event_id, conversation_id, sender, subject, classification, time_sent_utc,
    time_received_utc, min(time_received_utc) OVER (PARTITION BY message_id) AS first_received_utc
FROM email_events
ORDER BY time_received_utc DESC NULLS LAST, event_id DESC"""

LOAD_REFERENCES = f"{_REFERENCE_CTES} FROM load_references"

LOAD_CROSSWALK = f"""{_REFERENCE_CTES}
SELECT
    loadnumber, partycode, carrier_code, carrier_name, min(partyname) AS partyname,
    list_sort(list_distinct(list(refnum))) AS refnums
FROM load_references
GROUP BY ALL"""

CROSSWALK_PROFILE = f"""
SELECT
    count(*) AS entries, count(DISTINCT loadnumber) AS loads,
    count(DISTINCT partycode) AS customers, count(DISTINCT carrier_code) AS carriers,
    avg(len(refnums)) AS avg_refnums, max(len(refnums))::INT AS max_refnums
FROM ({LOAD_CROSSWALK})"""

RESOLVED_REFNUMS = f"""{_REFERENCE_CTES}
SELECT DISTINCT ON (upper(refnum))
    upper(refnum) AS refnum, loadnumber, partycode, carrier_code, carrier_name
FROM load_references
WHERE refnum <> ''
ORDER BY loadnumber DESC, partycode DESC, carrier_name DESC NULLS FIRST"""

AMBIGUOUS_REFNUMS = f"""{_REFERENCE_CTES}
SELECT
    upper(refnum) AS refnum, count(DISTINCT loadnumber) AS load_count,
    count(DISTINCT partycode) AS customer_count, count(DISTINCT carrier_code) AS carrier_count,
    max(loadnumber) AS winning_loadnumber
FROM load_references
WHERE refnum <> ''
GROUP BY 1
HAVING load_count > 1"""

MULTI_CARRIER_LOADS = f"""{_REFERENCE_CTES}
SELECT
    loadnumber, list(DISTINCT carrier_code ORDER BY carrier_code) AS carrier_codes,
    count(*) AS booking_rows
FROM bookings
GROUP BY 1
HAVING count(DISTINCT carrier_code) > 1"""
