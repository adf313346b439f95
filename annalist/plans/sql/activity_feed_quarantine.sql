-- Activity rows with a NULL or malformed customer id, or replaying an earlier copy.
WITH r AS (
    SELECT activity_id, customer_id, activity_ts, received_at,
           row_number() OVER (PARTITION BY activity_id) AS copy
    FROM activity_records
),
x AS (
    SELECT *, CASE WHEN customer_id IS NULL THEN 'null_customer'
                   WHEN NOT regexp_full_match(customer_id, 'C[0-9]{10}') THEN 'bad_customer_id'
                   WHEN copy > 1 THEN 'replay' END AS reason
    FROM r
)
SELECT activity_id, customer_id, activity_ts, received_at, reason FROM x WHERE reason IS NOT NULL
