-- Whether all of a customer's text is within its limits.
NOT coalesce(
    length(customer_name) > 100
    OR length(gender) > 1
    OR length(city) > 100
    OR length(state) > 100
    OR length(region) > 50
    OR length(segment) > 20, false)
