WITH prod AS (
  SELECT sku, genreID FROM (
    SELECT sku, genreID, ROW_NUMBER() OVER (PARTITION BY sku
      ORDER BY priceUpdateDate DESC NULLS LAST, departmentID NULLS LAST, genreID NULLS LAST) AS rn
    FROM dw_products) WHERE rn = 1),
genre AS (SELECT id, MIN(value) AS genre FROM dw_lookups WHERE dimension = 'genre' GROUP BY id),
rev AS (
  SELECT strftime(d.saleDate, '%Y-%m') AS month, genre.genre,
         CAST(SUM(CAST(f.totalPrice AS DECIMAL(18,2))) AS DOUBLE) AS revenue
  FROM dw_fact_sales f
  JOIN dw_dates d ON f.dateID = d.dateID
  JOIN prod ON f.sku = prod.sku
  JOIN genre ON prod.genreID = genre.id
  WHERE genre.genre IS NOT NULL AND d.saleDate IS NOT NULL
  GROUP BY 1, 2),
ranked AS (
  SELECT month, genre, revenue,
         ROW_NUMBER() OVER (PARTITION BY month ORDER BY revenue DESC NULLS LAST, genre) AS rank
  FROM rev)
SELECT month, CAST(rank AS INTEGER) AS rank, genre, revenue FROM ranked WHERE rank <= 3
