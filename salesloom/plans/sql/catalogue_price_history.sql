WITH pages AS (
  SELECT page_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS b
  FROM catalogue_pages WHERE http_status = 200),
good AS (SELECT page_id, fetched_at, b FROM pages WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.products') = 'ARRAY'),
items AS (SELECT page_id, fetched_at, b, unnest(range(CAST(json_array_length(b, '$.products') AS BIGINT))) AS pos FROM good),
listing AS (
  SELECT page_id, fetched_at, pos, TRY_CAST(j->>'$.sku' AS BIGINT) AS sku,
         TRY_CAST(j->>'$.salePrice' AS DOUBLE) AS salePrice, TRY_CAST(j->>'$.regularPrice' AS DOUBLE) AS regularPrice
  FROM (SELECT page_id, fetched_at, pos, json_extract(b, '$.products[' || pos || ']') AS j FROM items)),
o AS (SELECT *, LAG(salePrice) OVER w AS prev, ROW_NUMBER() OVER w AS rn
      FROM listing WHERE sku IS NOT NULL
      WINDOW w AS (PARTITION BY sku ORDER BY fetched_at, page_id, pos))
SELECT sku, fetched_at, page_id, salePrice, CASE WHEN rn > 1 THEN prev END AS previous_price, regularPrice
FROM o WHERE rn = 1 OR salePrice IS DISTINCT FROM prev
