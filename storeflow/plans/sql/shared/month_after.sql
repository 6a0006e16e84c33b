-- The month after a group of months, as yyyy-MM.
strftime(max(month) + INTERVAL 1 MONTH, '%Y-%m')
