-- uses: resolved_deliveries, load_fact_delivery
SELECT extract_date, delivery_id, array_to_string(missing, ',') AS missing, len(missing)::INTEGER AS missing_count, load_date
FROM resolved_deliveries LEFT JOIN load_fact_delivery USING (delivery_id)
WHERE len(resolved_deliveries.missing) > 0
