WITH m AS (
  SELECT f.customerID, MAX(d.saleDate) AS recency, CAST(COUNT(*) AS BIGINT) AS frequency,
         CAST(COALESCE(SUM(CAST(f.totalPrice AS DECIMAL(18,2))), 0) AS DOUBLE) AS monetary
  FROM dw_fact_sales f JOIN dw_dates d ON f.dateID = d.dateID
  WHERE d.saleDate IS NOT NULL AND f.customerID IN (SELECT customerID FROM dw_customers)
  GROUP BY f.customerID),
n AS (SELECT COUNT(*) AS n FROM m)
SELECT customerID, recency, frequency, monetary,
  CAST(1 + floor(5 * (ROW_NUMBER() OVER (ORDER BY recency, customerID) - 1) / n) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (ROW_NUMBER() OVER (ORDER BY frequency, customerID) - 1) / n) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (ROW_NUMBER() OVER (ORDER BY monetary, customerID) - 1) / n) AS INTEGER) AS m_score
FROM m, n
