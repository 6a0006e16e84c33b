-- The KPI columns, as aggregates over priced sales.
count(DISTINCT transaction_id) AS orders, coalesce(sum(amount), 0)::DOUBLE AS revenue,
avg(discount_pct) AS avg_discount, count(DISTINCT customer_id) AS customers
