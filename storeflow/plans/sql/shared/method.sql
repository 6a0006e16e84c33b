-- The forecast method for a group of months.
CASE WHEN count(*) >= 6 THEN 'linear_regression' ELSE 'naive_mean_last3' END
