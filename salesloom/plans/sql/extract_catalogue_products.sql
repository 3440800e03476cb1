WITH pages AS (
  SELECT page_id, fetched_at, CASE WHEN json_valid(body) THEN body END AS b
  FROM catalogue_pages WHERE http_status = 200),
good AS (SELECT page_id, fetched_at, b FROM pages WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.products') = 'ARRAY'),
items AS (SELECT page_id, fetched_at, b, unnest(range(CAST(json_array_length(b, '$.products') AS BIGINT))) AS pos FROM good),
listing AS (
  SELECT page_id, fetched_at, pos, TRY_CAST((j->>'$.sku') AS BIGINT) AS "sku",
         (j->>'$.name') AS "name",
         (j->>'$.type') AS "type",
         (j->>'$.startDate') AS "startDate",
         TRY_CAST((j->>'$.new') AS BOOLEAN) AS "new",
         TRY_CAST((j->>'$.active') AS BOOLEAN) AS "active",
         (j->>'$.activeUpdateDate') AS "activeUpdateDate",
         TRY_CAST((j->>'$.regularPrice') AS DOUBLE) AS "regularPrice",
         TRY_CAST((j->>'$.salePrice') AS DOUBLE) AS "salePrice",
         (j->>'$.priceUpdateDate') AS "priceUpdateDate",
         TRY_CAST((j->>'$.digital') AS BOOLEAN) AS "digital",
         TRY_CAST((j->>'$.preowned') AS BOOLEAN) AS "preowned",
         (j->>'$.url') AS "url",
         (j->>'$.productTemplate') AS "productTemplate",
         CASE WHEN regexp_matches((j->>'$.customerReviewCount'), '^\s*[+-]?[0-9]+\s*$') THEN TRY_CAST((j->>'$.customerReviewCount') AS INTEGER) END AS "customerReviewCount",
         TRY_CAST((j->>'$.customerReviewAverage') AS DOUBLE) AS "customerReviewAverage",
         TRY_CAST((j->>'$.customerTopRated') AS BOOLEAN) AS "customerTopRated",
         (j->>'$.format') AS "format",
         TRY_CAST((j->>'$.freeShipping') AS BOOLEAN) AS "freeShipping",
         CASE WHEN (j->>'$.shippingCost') IS NULL OR (j->>'$.shippingCost') = '' THEN NULL ELSE TRY_CAST((j->>'$.shippingCost') AS DOUBLE) END AS shippingCost,
         TRY_CAST((j->>'$.specialOrder') AS BOOLEAN) AS "specialOrder",
         (j->>'$.shortDescription') AS "shortDescription",
         (j->>'$.class') AS "class",
         (j->>'$.subclass') AS "subclass",
         (j->>'$.department') AS "department",
         (j->>'$.mpaaRating') AS "mpaaRating",
         (j->>'$.image') AS "image",
         (j->>'$.condition') AS "condition",
         (j->>'$.genre') AS "genre"
  FROM (SELECT page_id, fetched_at, pos, json_extract(b, '$.products[' || pos || ']') AS j FROM items)),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY sku ORDER BY fetched_at DESC, page_id DESC, pos) AS rn
           FROM listing WHERE sku IS NOT NULL)
SELECT "sku", "name", "type", "startDate", "new", "active", "activeUpdateDate", "regularPrice", "salePrice", "priceUpdateDate", "digital", "preowned", "url", "productTemplate", "customerReviewCount", "customerReviewAverage", "customerTopRated", "format", "freeShipping", "shippingCost", "specialOrder", "shortDescription", "class", "subclass", "department", "mpaaRating", "image", "condition", "genre", page_id, fetched_at FROM ranked WHERE rn = 1
