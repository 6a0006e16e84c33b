SELECT row_number() OVER (ORDER BY m.monetary DESC, customer_id)::INT AS position,
       customer_id, customer_id::VARCHAR AS customer_label, m.monetary::DOUBLE AS monetary
FROM ({customer_measures}) m ORDER BY position LIMIT 5
