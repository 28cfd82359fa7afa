SELECT present(customer_id) AS customer_id,
       present(customer_person_id) AS customer_person_id,
       present(customer_contact_id) AS customer_contact_id,
       present(customer_zip) AS customer_zip,
       present(customer_city) AS customer_city,
       present(customer_state) AS customer_state,
       present(note) AS note
FROM raw_customers
