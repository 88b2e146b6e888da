-- Every number that names a single-carrier truckload, with its load, customer and carrier.
-- The only parameter is startdate, a UTC day.
WITH orders_on_loads AS (
    SELECT DISTINCT loadnumber, ordernumber AS customerordernumber
    FROM activity
    WHERE is_deleted = 0
        AND createdatetime >= timestamp_seconds(unix_date(DATE(:startdate)) * 86400L)
),

order_customers AS (
    SELECT customerordernumber, orderpartyid, partycode, party_name AS partyname
    FROM order_party
    JOIN party USING (partynumber)
    JOIN customer_order USING (customerorderid)
    WHERE startswith(partycode, 'C')
        AND order_party.is_deleted = 0
        AND party.is_deleted = 0
        AND customer_order.is_deleted = 0
),

-- The second branch stands for an order party's load and order numbers.
reference_sources AS (
    SELECT foreignid AS orderpartyid, array(ref_value) AS typed_in
    FROM reference_number
    WHERE entityid = 2 AND is_deleted = 0
    UNION ALL
    SELECT orderpartyid, NULL
    FROM order_party
),

numbers AS (
    SELECT DISTINCT loadnumber, partycode, partyname, refnum
    FROM orders_on_loads
    JOIN order_customers USING (customerordernumber)
    JOIN reference_sources USING (orderpartyid)
    LATERAL VIEW explode(
        coalesce(typed_in, array(STRING(loadnumber), STRING(customerordernumber)))
    ) AS refnum
),

bookings AS (
    SELECT load_num AS loadnumber, carrier_code, party_name AS carrier_name
    FROM party
    JOIN party_type USING (partytypeid)
    JOIN load_book ON carrier_code = partycode
    WHERE type_description = 'Carriers' AND truckload_flag AND NOT bounced
),

single_carrier_loads AS (
    SELECT loadnumber, min(carrier_code) AS carrier_code
    FROM bookings
    GROUP BY loadnumber
    HAVING min(bookings.carrier_code) = max(bookings.carrier_code)
)

SELECT loadnumber, partycode, partyname, refnum, carrier_code, carrier_name
FROM bookings
JOIN single_carrier_loads USING (loadnumber, carrier_code)
JOIN numbers USING (loadnumber)
