-- The next revenue of a group of numbered months.
CASE WHEN count(*) >= 6 THEN regr_intercept(revenue, t) + regr_slope(revenue, t) * count(*)
     ELSE avg(revenue) FILTER (t >= n - 3) END
