WITH links(col, violations) AS (
    SELECT 'customerID', count(*) FROM dw_fact_sales f
    WHERE customerID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_customers c WHERE c.customerID = f.customerID)
    UNION ALL
    SELECT 'dateID', count(*) FROM dw_fact_sales f
    WHERE dateID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_dates d WHERE d.dateID = f.dateID)
    UNION ALL
    SELECT 'paymentMethodID', count(*) FROM dw_fact_sales f
    WHERE paymentMethodID IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM dw_lookups l WHERE l.dimension = 'paymentMethod' AND l.id = f.paymentMethodID)
),
ids AS (SELECT id, count(*) AS n FROM dw_fact_sales GROUP BY id)
SELECT 'primary' AS kind, 'fact_sales.id' AS "column",
       CAST(coalesce(sum(CASE WHEN id IS NULL THEN n WHEN n > 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations
FROM ids
UNION ALL
SELECT 'foreign', 'fact_sales.' || col, violations FROM links
