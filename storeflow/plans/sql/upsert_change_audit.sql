WITH compared AS (
    SELECT customer_id,
           CASE WHEN a.customer_id IS NULL THEN 'reject' WHEN c.customer_id IS NULL THEN 'insert' END AS settled,
           concat_ws(',',
               CASE WHEN a.customer_name IS DISTINCT FROM c.customer_name THEN 'customer_name' END,
               CASE WHEN a.gender IS DISTINCT FROM c.gender THEN 'gender' END,
               CASE WHEN a.age IS DISTINCT FROM c.age THEN 'age' END,
               CASE WHEN a.city IS DISTINCT FROM c.city THEN 'city' END,
               CASE WHEN a.state IS DISTINCT FROM c.state THEN 'state' END,
               CASE WHEN a.region IS DISTINCT FROM c.region THEN 'region' END,
               CASE WHEN a.signup_date IS DISTINCT FROM c.signup_date THEN 'signup_date' END,
               CASE WHEN a.segment IS DISTINCT FROM c.segment THEN 'segment' END) AS changed,
           (a.customer_name IS NULL AND c.customer_name IS NOT NULL)::INT
           + (a.gender IS NULL AND c.gender IS NOT NULL)::INT
           + (a.age IS NULL AND c.age IS NOT NULL)::INT
           + (a.city IS NULL AND c.city IS NOT NULL)::INT
           + (a.state IS NULL AND c.state IS NOT NULL)::INT
           + (a.region IS NULL AND c.region IS NOT NULL)::INT
           + (a.signup_date IS NULL AND c.signup_date IS NOT NULL)::INT
           + (a.segment IS NULL AND c.segment IS NOT NULL)::INT AS nulled
    FROM (SELECT DISTINCT customer_id FROM customers_staging WHERE customer_id IS NOT NULL)
    LEFT JOIN ({accepted_customers}) a USING (customer_id) LEFT JOIN customers c USING (customer_id)
)
SELECT customer_id, coalesce(settled, if(changed = '', 'unchanged', 'update')) AS action,
       if(action = 'update', changed, NULL) AS changed_columns, if(action = 'update', nulled, 0) AS nulled_count
FROM compared
