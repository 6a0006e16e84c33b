SELECT store_id, count(*) AS months_tested, avg(actual) AS mean_actual,
       avg(linear_error) AS linear_error, avg(naive_error) AS naive_error,
       avg(linear_forecast - actual) AS linear_bias, avg(naive_forecast - actual) AS naive_bias
FROM ({forecast_backtest}) GROUP BY store_id
