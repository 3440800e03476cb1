WITH members AS (
    SELECT 'customer' AS dimension, customerID AS id,
           min(customerID) OVER (PARTITION BY customerName, customerAge, customerGender, customuerEmail,
                                              customerCountry) AS kept_id
    FROM dw_customers
    UNION ALL
    SELECT 'date', dateID, min(dateID) OVER (PARTITION BY saleDate) FROM dw_dates
    UNION ALL
    SELECT dimension, id, min(id) OVER (PARTITION BY dimension, value) FROM dw_lookups
), uses AS (
    SELECT 'customer' AS dimension, customerID AS id FROM dw_fact_sales
    UNION ALL SELECT 'date', dateID FROM dw_fact_sales
    UNION ALL SELECT 'paymentMethod', paymentMethodID FROM dw_fact_sales
    UNION ALL SELECT 'type', typeID FROM dw_products
    UNION ALL SELECT 'format', formatID FROM dw_products
    UNION ALL SELECT 'class', classID FROM dw_products
    UNION ALL SELECT 'subclass', subclassID FROM dw_products
    UNION ALL SELECT 'department', departmentID FROM dw_products
    UNION ALL SELECT 'genre', genreID FROM dw_products
), moved AS (
    SELECT dimension, id, count(*) AS n FROM uses GROUP BY dimension, id
)
SELECT DISTINCT m.dimension, m.id AS old_id, m.kept_id, coalesce(u.n, 0) AS moved
FROM members m LEFT JOIN moved u ON u.dimension = m.dimension AND u.id = m.id
WHERE m.id > m.kept_id
