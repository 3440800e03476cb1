SELECT f.customerID, CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(SUM(CAST(f.totalPrice AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       CAST(COUNT(DISTINCT f.sku) AS BIGINT) AS products,
       MIN(d.saleDate) AS first_sale, MAX(d.saleDate) AS last_sale
FROM dw_fact_sales f LEFT JOIN dw_dates d ON f.dateID = d.dateID
WHERE f.customerID IN (SELECT customerID FROM dw_customers)
GROUP BY f.customerID
