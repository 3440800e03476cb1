WITH pk AS (
  SELECT 'dw_products.sku' AS col, (SELECT COUNT(*) FROM dw_products WHERE sku IS NULL)
       + (SELECT COUNT(*) FROM (SELECT sku FROM dw_products WHERE sku IS NOT NULL GROUP BY sku HAVING COUNT(*) > 1)) AS v
  UNION ALL SELECT 'dw_customers.customerID', (SELECT COUNT(*) FROM dw_customers WHERE customerID IS NULL)
       + (SELECT COUNT(*) FROM (SELECT customerID FROM dw_customers WHERE customerID IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'dw_dates.dateID', (SELECT COUNT(*) FROM dw_dates WHERE dateID IS NULL)
       + (SELECT COUNT(*) FROM (SELECT dateID FROM dw_dates WHERE dateID IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL SELECT 'dw_fact_sales.id', (SELECT COUNT(*) FROM dw_fact_sales WHERE id IS NULL)
       + (SELECT COUNT(*) FROM (SELECT id FROM dw_fact_sales WHERE id IS NOT NULL GROUP BY 1 HAVING COUNT(*) > 1))
  UNION ALL
  SELECT 'dw_lookups.' || d || '.id',
         (SELECT COUNT(*) FROM dw_lookups WHERE dimension = d AND id IS NULL)
       + (SELECT COUNT(*) FROM (SELECT id FROM dw_lookups WHERE dimension = d AND id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1))
  FROM (VALUES ('type'), ('format'), ('class'), ('subclass'), ('department'), ('genre'), ('paymentMethod')) t(d)),
fk AS (
  SELECT 'dw_fact_sales.sku' AS col, COUNT(*) AS v FROM dw_fact_sales f
   WHERE f.sku IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_products p WHERE p.sku = f.sku)
  UNION ALL SELECT 'dw_fact_sales.customerID', COUNT(*) FROM dw_fact_sales f
   WHERE f.customerID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_customers c WHERE c.customerID = f.customerID)
  UNION ALL SELECT 'dw_fact_sales.dateID', COUNT(*) FROM dw_fact_sales f
   WHERE f.dateID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_dates d WHERE d.dateID = f.dateID)
  UNION ALL SELECT 'dw_fact_sales.paymentMethodID', COUNT(*) FROM dw_fact_sales f
   WHERE f.paymentMethodID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_lookups l WHERE l.dimension = 'paymentMethod' AND l.id = f.paymentMethodID)
  UNION ALL
  SELECT 'dw_products.' || d || 'ID', (
    SELECT COUNT(*) FROM (SELECT CASE d WHEN 'type' THEN typeID WHEN 'format' THEN formatID WHEN 'class' THEN classID
                                  WHEN 'subclass' THEN subclassID WHEN 'department' THEN departmentID ELSE genreID END AS k
                          FROM dw_products) p
    WHERE p.k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dw_lookups l WHERE l.dimension = d AND l.id = p.k))
  FROM (VALUES ('type'), ('format'), ('class'), ('subclass'), ('department'), ('genre')) t(d))
SELECT 'primary' AS kind, col AS "column", CAST(v AS BIGINT) AS violations FROM pk
UNION ALL
SELECT 'foreign', col, CAST(v AS BIGINT) FROM fk
