SELECT s.sku, s.customerCountry, s.saleDate,
       CASE WHEN c.lat IS NULL OR c.lon IS NULL THEN {'lat': 0.0, 'lon': 0.0}
            ELSE {'lat': CAST(c.lat AS DOUBLE), 'lon': CAST(c.lon AS DOUBLE)} END AS location
FROM staging_sales s LEFT JOIN countries c ON s.customerCountry = c.country
