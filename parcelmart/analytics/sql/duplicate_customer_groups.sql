-- uses: latest_customers
WITH RECURSIVE contacts AS (
    SELECT customer_id, lower(email) AS contact FROM latest_customers
    WHERE regexp_full_match(email, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}')
    UNION ALL
    SELECT customer_id, regexp_replace(phone, '[^0-9]', '', 'g') AS digits FROM latest_customers WHERE length(digits) >= 7
), reached (customer_id, lower_id) AS (
    SELECT customer_id, customer_id FROM latest_customers
    UNION
    SELECT neighbour.customer_id, lower_id
    FROM reached JOIN contacts own USING (customer_id) JOIN contacts neighbour USING (contact)
    WHERE lower_id < neighbour.customer_id
)
SELECT customer_id, min(lower_id) AS group_id, count(*) OVER (PARTITION BY min(lower_id)) AS group_size
FROM reached
GROUP BY customer_id
