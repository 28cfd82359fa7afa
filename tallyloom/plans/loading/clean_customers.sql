SELECT trimmed(customer_id) AS customer_id,
       trimmed(customer_person_id) AS customer_person_id,
       trimmed(customer_contact_id) AS customer_contact_id,
       trimmed(customer_zip) AS customer_zip,
       lower(coalesce(trimmed(customer_city), 'unknown')) AS customer_city,
       upper(coalesce(trimmed(customer_state), 'unknown')) AS customer_state,
       trimmed(note) AS note
FROM (SELECT DISTINCT * FROM typed_customers)
