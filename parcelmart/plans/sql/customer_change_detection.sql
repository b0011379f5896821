-- uses: stage_customers
WITH known AS (
    SELECT DISTINCT days.extract_date, staged.customer_id
    FROM (SELECT DISTINCT extract_date FROM stage_customers) days
    JOIN stage_customers staged ON staged.extract_date <= days.extract_date
), compared AS (
    SELECT known.*, now.customer_id IS NULL AS absent, before.customer_id IS NULL AS unseen, concat_ws(',',
           CASE WHEN now.customer_name IS DISTINCT FROM before.customer_name THEN 'customer_name' END,
           CASE WHEN now.gender IS DISTINCT FROM before.gender THEN 'gender' END,
           CASE WHEN now.date_of_birth IS DISTINCT FROM before.date_of_birth THEN 'date_of_birth' END,
           CASE WHEN now.phone IS DISTINCT FROM before.phone THEN 'phone' END,
           CASE WHEN now.email IS DISTINCT FROM before.email THEN 'email' END,
           CASE WHEN now.address IS DISTINCT FROM before.address THEN 'address' END,
           CASE WHEN now.commune IS DISTINCT FROM before.commune THEN 'commune' END,
           CASE WHEN now.district IS DISTINCT FROM before.district THEN 'district' END,
           CASE WHEN now.province IS DISTINCT FROM before.province THEN 'province' END,
           CASE WHEN now.country IS DISTINCT FROM before.country THEN 'country' END,
           CASE WHEN now.postal_code IS DISTINCT FROM before.postal_code THEN 'postal_code' END,
           CASE WHEN now.customer_type IS DISTINCT FROM before.customer_type THEN 'customer_type' END,
           CASE WHEN now.loyalty_level IS DISTINCT FROM before.loyalty_level THEN 'loyalty_level' END,
           CASE WHEN now.preferred_contact IS DISTINCT FROM before.preferred_contact THEN 'preferred_contact' END,
           CASE WHEN now.is_active IS DISTINCT FROM before.is_active THEN 'is_active' END) AS differences
    FROM known
    LEFT JOIN stage_customers now ON now.customer_id = known.customer_id AND now.extract_date = known.extract_date
    ASOF LEFT JOIN stage_customers before ON before.customer_id = known.customer_id AND known.extract_date > before.extract_date
)
SELECT extract_date, customer_id,
       CASE WHEN absent THEN 'MISSING' WHEN unseen THEN 'NEW' WHEN differences = '' THEN 'SAME' ELSE 'CHANGED' END AS change,
       CASE WHEN change = 'CHANGED' THEN differences END AS changed_columns
FROM compared
