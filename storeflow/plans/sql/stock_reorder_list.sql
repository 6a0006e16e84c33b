SELECT product_id, as_of, closing_stock, daily_sold,
       ceil((greatest(daily_sold, 0) * 14)::DECIMAL(38, 6))::BIGINT + 10 - greatest(closing_stock, 0) AS order_units
FROM ({stock_days_of_cover}) WHERE order_units > 0
