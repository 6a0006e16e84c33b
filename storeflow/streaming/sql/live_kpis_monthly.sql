SELECT * REPLACE (revenue::DECIMAL(38, 2) AS revenue) FROM ({kpis_monthly})
