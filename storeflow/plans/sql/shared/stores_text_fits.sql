-- Whether all of a store's text is within its limits.
NOT coalesce(
    length(store_name) > 100
    OR length(city) > 100
    OR length(state) > 100
    OR length(region) > 50, false)
