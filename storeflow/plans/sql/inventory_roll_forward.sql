WITH RECURSIVE days AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY date) AS step,
           coalesce(purchased, 0)::BIGINT - coalesce(sold, 0) AS moved
    FROM ({usable_days})
), book AS (
    SELECT product_id, date, step, closing_stock, greatest(coalesce(opening_stock, 0), 0) + moved AS net FROM days
    WHERE step = 1
    UNION ALL
    SELECT d.product_id, d.date, d.step, d.closing_stock, greatest(b.net, 0) + d.moved
    FROM book b JOIN days d ON d.product_id = b.product_id AND d.step = b.step + 1
)
SELECT product_id, date, greatest(net, 0) AS book_stock, greatest(-net, 0) AS shortfall,
       closing_stock - book_stock AS drift FROM book
