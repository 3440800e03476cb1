WITH daily AS (
  SELECT CAST(d.saleDate AS DATE) AS day, SUM(CAST(f.totalPrice AS DECIMAL(18,2))) AS r
  FROM dw_fact_sales f JOIN dw_dates d ON f.dateID = d.dateID
  WHERE d.saleDate IS NOT NULL
  GROUP BY 1)
SELECT day, CAST(r AS DOUBLE) AS revenue,
       CAST(COALESCE(SUM(r) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DOUBLE) AS running_revenue
FROM daily
