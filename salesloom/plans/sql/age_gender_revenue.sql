SELECT CASE WHEN c.customerAge IS NULL THEN 'unknown'
            WHEN c.customerAge BETWEEN 18 AND 24 THEN '18-24'
            WHEN c.customerAge BETWEEN 25 AND 34 THEN '25-34'
            WHEN c.customerAge BETWEEN 35 AND 44 THEN '35-44'
            WHEN c.customerAge BETWEEN 45 AND 54 THEN '45-54'
            WHEN c.customerAge BETWEEN 55 AND 64 THEN '55-64'
            ELSE 'other' END AS band,
       c.customerGender, CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(SUM(CAST(f.totalPrice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM dw_fact_sales f JOIN dw_customers c ON f.customerID = c.customerID
GROUP BY 1, 2
