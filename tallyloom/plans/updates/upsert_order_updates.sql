SELECT *, NULL::BIGINT AS update_id FROM clean_orders ANTI JOIN newest_updates USING (order_id)
UNION ALL BY NAME
SELECT * EXCLUDE (changed_at, received_at, n_updates)
FROM newest_updates
WHERE order_status IN (FROM valid_statuses)
