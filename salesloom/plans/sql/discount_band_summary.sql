SELECT CASE WHEN discount IS NULL THEN 'unknown' WHEN discount < 0 THEN 'increase'
            WHEN discount = 0 THEN 'none' WHEN discount <= 10 THEN 'upto10'
            WHEN discount <= 25 THEN 'upto25' WHEN discount <= 50 THEN 'upto50'
            ELSE 'over50' END AS band,
       CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(SUM(CAST(totalPrice AS DECIMAL(18,2))) AS DOUBLE) AS revenue,
       AVG(discount) AS avg_discount
FROM dw_fact_sales GROUP BY 1
