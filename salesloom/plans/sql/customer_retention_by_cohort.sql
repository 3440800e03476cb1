WITH act AS (
  SELECT DISTINCT f.customerID, strftime(d.saleDate, '%Y-%m') AS month
  FROM dw_fact_sales f JOIN dw_dates d ON f.dateID = d.dateID
  WHERE f.customerID IS NOT NULL AND d.saleDate IS NOT NULL),
coh AS (SELECT customerID, MIN(month) AS cohort FROM act GROUP BY 1),
sizes AS (SELECT cohort, COUNT(*) AS cohort_size FROM coh GROUP BY 1)
SELECT coh.cohort,
       CAST((CAST(substr(act.month, 1, 4) AS INT) * 12 + CAST(substr(act.month, 6, 2) AS INT))
          - (CAST(substr(coh.cohort, 1, 4) AS INT) * 12 + CAST(substr(coh.cohort, 6, 2) AS INT)) AS INTEGER) AS months_since,
       CAST(COUNT(*) AS BIGINT) AS active, CAST(MAX(sizes.cohort_size) AS BIGINT) AS cohort_size
FROM act JOIN coh USING (customerID) JOIN sizes USING (cohort)
GROUP BY 1, 2
