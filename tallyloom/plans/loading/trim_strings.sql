SELECT trimmed(customer_id) AS customer_id,
       trimmed(customer_person_id) AS customer_person_id,
       trimmed(customer_contact_id) AS customer_contact_id,
       trimmed(customer_zip) AS customer_zip,
       trimmed(customer_city) AS customer_city,
       trimmed(customer_state) AS customer_state,
       trimmed(note) AS note
FROM typed_customers
