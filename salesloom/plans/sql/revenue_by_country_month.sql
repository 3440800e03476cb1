SELECT strftime(d.saleDate, '%Y-%m') AS month, c.customerCountry,
       CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(SUM(CAST(f.totalPrice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM dw_fact_sales f
LEFT JOIN dw_dates d ON f.dateID = d.dateID
LEFT JOIN dw_customers c ON f.customerID = c.customerID
GROUP BY 1, 2
