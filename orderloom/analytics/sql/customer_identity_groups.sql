WITH RECURSIVE links AS (
    SELECT * FROM (
        SELECT customer_id, customer_unique_id AS person FROM raw_customers
        UNION SELECT customer_id, customer_unique_id FROM customer_updates
    )
    WHERE customer_id IS NOT NULL AND person IS NOT NULL
),
reached (person, account) AS (
    SELECT person, min(customer_id) FROM links GROUP BY person
    UNION
    SELECT other.person, account
    FROM reached JOIN links USING (person) JOIN links AS other USING (customer_id)
),
named AS (
    SELECT customer_id, person, min(account) AS group_id
    FROM links JOIN reached USING (person) GROUP BY ALL
)
SELECT DISTINCT
    customer_id,
    group_id,
    count(DISTINCT customer_id) OVER (PARTITION BY group_id) AS group_accounts,
    count(DISTINCT person) OVER (PARTITION BY group_id) AS group_person_ids
FROM named
