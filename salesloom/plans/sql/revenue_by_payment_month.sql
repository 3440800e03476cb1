WITH pm AS (SELECT id, MIN(value) AS paymentMethod FROM dw_lookups WHERE dimension = 'paymentMethod' GROUP BY id)
SELECT strftime(d.saleDate, '%Y-%m') AS month, pm.paymentMethod,
       CAST(COUNT(*) AS BIGINT) AS sales,
       CAST(SUM(CAST(f.totalPrice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
FROM dw_fact_sales f
LEFT JOIN dw_dates d ON f.dateID = d.dateID
LEFT JOIN pm ON f.paymentMethodID = pm.id
GROUP BY 1, 2
