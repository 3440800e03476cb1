SELECT strftime(d.saleDate, '%Y-%m') AS month,
       CAST(COUNT(*) AS BIGINT) AS sales, CAST(SUM(f.quantitySold) AS BIGINT) AS quantity,
       CAST(SUM(CAST(f.totalPrice AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT f.customerID) AS BIGINT) AS customers,
       CAST(SUM(CAST(f.totalPrice AS DECIMAL(18,2))) / NULLIF(COUNT(f.totalPrice), 0) AS DOUBLE) AS avg_line
FROM dw_fact_sales f LEFT JOIN dw_dates d ON f.dateID = d.dateID
GROUP BY 1
