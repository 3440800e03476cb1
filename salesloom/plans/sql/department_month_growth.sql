WITH prod AS (
  SELECT sku, departmentID FROM (
    SELECT sku, departmentID, ROW_NUMBER() OVER (PARTITION BY sku
      ORDER BY priceUpdateDate DESC NULLS LAST, departmentID NULLS LAST, genreID NULLS LAST) AS rn
    FROM dw_products) WHERE rn = 1),
dept AS (SELECT id, MIN(value) AS department FROM dw_lookups WHERE dimension = 'department' GROUP BY id),
rev AS (
  SELECT strftime(d.saleDate, '%Y-%m') AS month, dept.department,
         CAST(SUM(CAST(f.totalPrice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
  FROM dw_fact_sales f
  JOIN dw_dates d ON f.dateID = d.dateID
  LEFT JOIN prod ON f.sku = prod.sku
  LEFT JOIN dept ON prod.departmentID = dept.id
  WHERE d.saleDate IS NOT NULL
  GROUP BY 1, 2)
SELECT a.month, a.department, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NULL OR b.revenue = 0 THEN NULL
            ELSE (a.revenue - b.revenue) / b.revenue END AS growth
FROM rev a LEFT JOIN rev b
  ON b.month = strftime(CAST(a.month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
 AND a.department IS NOT DISTINCT FROM b.department
