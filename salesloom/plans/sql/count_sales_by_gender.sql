SELECT CAST(COUNT(*) AS BIGINT) AS sales
FROM dw_fact_sales f JOIN dw_customers c ON f.customerID = c.customerID
WHERE c.customerGender = 'male'
