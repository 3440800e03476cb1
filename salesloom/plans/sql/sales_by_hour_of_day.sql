SELECT CAST(hour(d.saleDate) AS INTEGER) AS hour, CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(SUM(CAST(f.totalPrice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM dw_fact_sales f JOIN dw_dates d ON f.dateID = d.dateID
WHERE d.saleDate IS NOT NULL
GROUP BY 1
