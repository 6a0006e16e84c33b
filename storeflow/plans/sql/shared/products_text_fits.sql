-- Whether all of a product's text is within its limits.
NOT coalesce(
    length(category) > 100
    OR length(subcategory) > 100
    OR length(product_name) > 150, false)
