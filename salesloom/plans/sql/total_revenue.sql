SELECT CAST(SUM(CAST(totalPrice AS DECIMAL(18,2))) AS DOUBLE) AS total FROM dw_fact_sales
