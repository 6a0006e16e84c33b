SELECT received_at::DATE AS received_date, count(*) AS arrivals, count(*) - count(transaction_date) AS undated,
       count(*) FILTER (late) AS late_rows, coalesce(sum(gross_amount) FILTER (late), 0) AS late_revenue,
       max(received_at::DATE - transaction_date)::INT AS max_delay_days
FROM (SELECT *, date_trunc('month', transaction_date) < date_trunc('month', received_at) AS late FROM transaction_feed)
GROUP BY received_date
