WITH
stg_pre AS (SELECT *, trim(regexp_replace(saleDate, ' +', ' ', 'g')) AS fd FROM staging_sales),
stg AS (
  SELECT 'staging' AS source, TRY_CAST(CAST("sku" AS VARCHAR) AS BIGINT) AS "sku", "name" AS "name", "type" AS "type", "startDate" AS "startDate", TRY_CAST(CAST("new" AS VARCHAR) AS BOOLEAN) AS "new", TRY_CAST(CAST("active" AS VARCHAR) AS BOOLEAN) AS "active", "activeUpdateDate" AS "activeUpdateDate", TRY_CAST(CAST("regularPrice" AS VARCHAR) AS DOUBLE) AS "regularPrice", TRY_CAST(CAST("salePrice" AS VARCHAR) AS DOUBLE) AS "salePrice", "priceUpdateDate" AS "priceUpdateDate", TRY_CAST(CAST("digital" AS VARCHAR) AS BOOLEAN) AS "digital", TRY_CAST(CAST("preowned" AS VARCHAR) AS BOOLEAN) AS "preowned", "url" AS "url", "productTemplate" AS "productTemplate", TRY_CAST(CAST("customerReviewCount" AS VARCHAR) AS INTEGER) AS "customerReviewCount", TRY_CAST(CAST("customerReviewAverage" AS VARCHAR) AS DOUBLE) AS "customerReviewAverage", TRY_CAST(CAST("customerTopRated" AS VARCHAR) AS BOOLEAN) AS "customerTopRated", "format" AS "format", TRY_CAST(CAST("freeShipping" AS VARCHAR) AS BOOLEAN) AS "freeShipping", CASE WHEN "shippingCost" IS NULL THEN 0.0 WHEN "shippingCost" = '' THEN NULL ELSE TRY_CAST("shippingCost" AS DOUBLE) END AS shippingCost, TRY_CAST(CAST("specialOrder" AS VARCHAR) AS BOOLEAN) AS "specialOrder", "shortDescription" AS "shortDescription", "class" AS "class", "subclass" AS "subclass", "department" AS "department", "mpaaRating" AS "mpaaRating", "image" AS "image", "condition" AS "condition", "genre" AS "genre", "customerName" AS "customerName", "customerAge" AS "customerAge", "customerGender" AS "customerGender", "customuerEmail" AS "customuerEmail", "customerCountry" AS "customerCountry", TRY_CAST(CAST("quantitySold" AS VARCHAR) AS INTEGER) AS "quantitySold", "paymentMethod" AS "paymentMethod", TRY_CAST(CAST("totalPrice" AS VARCHAR) AS DOUBLE) AS "totalPrice",
         CASE WHEN regexp_matches(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$') AND list_position(['janv','févr','mars','avr','mai','juin','juil','août','sept','oct','nov','déc'], regexp_extract(fd, '^(\S+) ', 1)) > 0 AND TRY_CAST(regexp_extract(fd, ' ([0-9]{1,2}):', 1) AS INT) BETWEEN 1 AND 12 THEN TRY_CAST(format('{:04d}-{:02d}-{:02d} {:02d}:{:02d}:00',
      TRY_CAST(regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 3) AS INT),
      list_position(['janv','févr','mars','avr','mai','juin','juil','août','sept','oct','nov','déc'], regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 1)),
      TRY_CAST(regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 2) AS INT),
      TRY_CAST(regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 4) AS INT) % 12
        + CASE WHEN regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 6) = 'PM' THEN 12 ELSE 0 END,
      TRY_CAST(regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 5) AS INT)) AS TIMESTAMP) END AS saleDate
  FROM stg_pre),
csv_split AS (
  SELECT file_name, line_no, line, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS f
  FROM csv_sales_lines WHERE line_no <> 1 AND line <> 'sku,name,type,startDate,new,active,activeUpdateDate,regularPrice,salePrice,priceUpdateDate,digital,preowned,url,productTemplate,customerReviewCount,customerReviewAverage,customerTopRated,format,freeShipping,shippingCost,specialOrder,shortDescription,class,subclass,department,mpaaRating,image,condition,genre,customerName,customerAge,customerGender,customuerEmail,customerCountry,saleDate,quantitySold,paymentMethod,totalPrice'),
csv_ok AS (SELECT * FROM csv_split WHERE len(f) = 38 AND array_to_string(f, ',') = line),
csv AS (
  SELECT 'csv' AS source, TRY_CAST(NULLIF(CASE WHEN f[1] LIKE '"%' THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END, '') AS BIGINT) AS "sku", NULLIF(CASE WHEN f[2] LIKE '"%' THEN replace(f[2][2:-2], '""', '"') ELSE f[2] END, '') AS "name", NULLIF(CASE WHEN f[3] LIKE '"%' THEN replace(f[3][2:-2], '""', '"') ELSE f[3] END, '') AS "type", NULLIF(CASE WHEN f[4] LIKE '"%' THEN replace(f[4][2:-2], '""', '"') ELSE f[4] END, '') AS "startDate", TRY_CAST(NULLIF(CASE WHEN f[5] LIKE '"%' THEN replace(f[5][2:-2], '""', '"') ELSE f[5] END, '') AS BOOLEAN) AS "new", TRY_CAST(NULLIF(CASE WHEN f[6] LIKE '"%' THEN replace(f[6][2:-2], '""', '"') ELSE f[6] END, '') AS BOOLEAN) AS "active", NULLIF(CASE WHEN f[7] LIKE '"%' THEN replace(f[7][2:-2], '""', '"') ELSE f[7] END, '') AS "activeUpdateDate", TRY_CAST(NULLIF(CASE WHEN f[8] LIKE '"%' THEN replace(f[8][2:-2], '""', '"') ELSE f[8] END, '') AS DOUBLE) AS "regularPrice", TRY_CAST(NULLIF(CASE WHEN f[9] LIKE '"%' THEN replace(f[9][2:-2], '""', '"') ELSE f[9] END, '') AS DOUBLE) AS "salePrice", NULLIF(CASE WHEN f[10] LIKE '"%' THEN replace(f[10][2:-2], '""', '"') ELSE f[10] END, '') AS "priceUpdateDate", TRY_CAST(NULLIF(CASE WHEN f[11] LIKE '"%' THEN replace(f[11][2:-2], '""', '"') ELSE f[11] END, '') AS BOOLEAN) AS "digital", TRY_CAST(NULLIF(CASE WHEN f[12] LIKE '"%' THEN replace(f[12][2:-2], '""', '"') ELSE f[12] END, '') AS BOOLEAN) AS "preowned", NULLIF(CASE WHEN f[13] LIKE '"%' THEN replace(f[13][2:-2], '""', '"') ELSE f[13] END, '') AS "url", NULLIF(CASE WHEN f[14] LIKE '"%' THEN replace(f[14][2:-2], '""', '"') ELSE f[14] END, '') AS "productTemplate", TRY_CAST(NULLIF(CASE WHEN f[15] LIKE '"%' THEN replace(f[15][2:-2], '""', '"') ELSE f[15] END, '') AS INTEGER) AS "customerReviewCount", TRY_CAST(NULLIF(CASE WHEN f[16] LIKE '"%' THEN replace(f[16][2:-2], '""', '"') ELSE f[16] END, '') AS DOUBLE) AS "customerReviewAverage", TRY_CAST(NULLIF(CASE WHEN f[17] LIKE '"%' THEN replace(f[17][2:-2], '""', '"') ELSE f[17] END, '') AS BOOLEAN) AS "customerTopRated", NULLIF(CASE WHEN f[18] LIKE '"%' THEN replace(f[18][2:-2], '""', '"') ELSE f[18] END, '') AS "format", TRY_CAST(NULLIF(CASE WHEN f[19] LIKE '"%' THEN replace(f[19][2:-2], '""', '"') ELSE f[19] END, '') AS BOOLEAN) AS "freeShipping", CASE WHEN NULLIF(CASE WHEN f[20] LIKE '"%' THEN replace(f[20][2:-2], '""', '"') ELSE f[20] END, '') IS NULL THEN 0.0 WHEN NULLIF(CASE WHEN f[20] LIKE '"%' THEN replace(f[20][2:-2], '""', '"') ELSE f[20] END, '') = '' THEN NULL ELSE TRY_CAST(NULLIF(CASE WHEN f[20] LIKE '"%' THEN replace(f[20][2:-2], '""', '"') ELSE f[20] END, '') AS DOUBLE) END AS shippingCost, TRY_CAST(NULLIF(CASE WHEN f[21] LIKE '"%' THEN replace(f[21][2:-2], '""', '"') ELSE f[21] END, '') AS BOOLEAN) AS "specialOrder", NULLIF(CASE WHEN f[22] LIKE '"%' THEN replace(f[22][2:-2], '""', '"') ELSE f[22] END, '') AS "shortDescription", NULLIF(CASE WHEN f[23] LIKE '"%' THEN replace(f[23][2:-2], '""', '"') ELSE f[23] END, '') AS "class", NULLIF(CASE WHEN f[24] LIKE '"%' THEN replace(f[24][2:-2], '""', '"') ELSE f[24] END, '') AS "subclass", NULLIF(CASE WHEN f[25] LIKE '"%' THEN replace(f[25][2:-2], '""', '"') ELSE f[25] END, '') AS "department", NULLIF(CASE WHEN f[26] LIKE '"%' THEN replace(f[26][2:-2], '""', '"') ELSE f[26] END, '') AS "mpaaRating", NULLIF(CASE WHEN f[27] LIKE '"%' THEN replace(f[27][2:-2], '""', '"') ELSE f[27] END, '') AS "image", NULLIF(CASE WHEN f[28] LIKE '"%' THEN replace(f[28][2:-2], '""', '"') ELSE f[28] END, '') AS "condition", NULLIF(CASE WHEN f[29] LIKE '"%' THEN replace(f[29][2:-2], '""', '"') ELSE f[29] END, '') AS "genre", NULLIF(CASE WHEN f[30] LIKE '"%' THEN replace(f[30][2:-2], '""', '"') ELSE f[30] END, '') AS "customerName", NULLIF(CASE WHEN f[31] LIKE '"%' THEN replace(f[31][2:-2], '""', '"') ELSE f[31] END, '') AS "customerAge", NULLIF(CASE WHEN f[32] LIKE '"%' THEN replace(f[32][2:-2], '""', '"') ELSE f[32] END, '') AS "customerGender", NULLIF(CASE WHEN f[33] LIKE '"%' THEN replace(f[33][2:-2], '""', '"') ELSE f[33] END, '') AS "customuerEmail", NULLIF(CASE WHEN f[34] LIKE '"%' THEN replace(f[34][2:-2], '""', '"') ELSE f[34] END, '') AS "customerCountry", TRY_CAST(NULLIF(CASE WHEN f[36] LIKE '"%' THEN replace(f[36][2:-2], '""', '"') ELSE f[36] END, '') AS INTEGER) AS "quantitySold", NULLIF(CASE WHEN f[37] LIKE '"%' THEN replace(f[37][2:-2], '""', '"') ELSE f[37] END, '') AS "paymentMethod", TRY_CAST(NULLIF(CASE WHEN f[38] LIKE '"%' THEN replace(f[38][2:-2], '""', '"') ELSE f[38] END, '') AS DOUBLE) AS "totalPrice",
         CASE WHEN regexp_matches(NULLIF(CASE WHEN f[35] LIKE '"%' THEN replace(f[35][2:-2], '""', '"') ELSE f[35] END, ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
              THEN TRY_CAST(NULLIF(CASE WHEN f[35] LIKE '"%' THEN replace(f[35][2:-2], '""', '"') ELSE f[35] END, '') AS TIMESTAMP) END AS saleDate
  FROM csv_ok),
js AS (
  SELECT 'json' AS source, TRY_CAST((record->>'$.sku') AS BIGINT) AS "sku", (record->>'$.name') AS "name", (record->>'$.type') AS "type", (record->>'$.startDate') AS "startDate", TRY_CAST((record->>'$.new') AS BOOLEAN) AS "new", TRY_CAST((record->>'$.active') AS BOOLEAN) AS "active", (record->>'$.activeUpdateDate') AS "activeUpdateDate", TRY_CAST((record->>'$.regularPrice') AS DOUBLE) AS "regularPrice", TRY_CAST((record->>'$.salePrice') AS DOUBLE) AS "salePrice", (record->>'$.priceUpdateDate') AS "priceUpdateDate", TRY_CAST((record->>'$.digital') AS BOOLEAN) AS "digital", TRY_CAST((record->>'$.preowned') AS BOOLEAN) AS "preowned", (record->>'$.url') AS "url", (record->>'$.productTemplate') AS "productTemplate", TRY_CAST((record->>'$.customerReviewCount') AS INTEGER) AS "customerReviewCount", TRY_CAST((record->>'$.customerReviewAverage') AS DOUBLE) AS "customerReviewAverage", TRY_CAST((record->>'$.customerTopRated') AS BOOLEAN) AS "customerTopRated", (record->>'$.format') AS "format", TRY_CAST((record->>'$.freeShipping') AS BOOLEAN) AS "freeShipping", CASE WHEN (record->>'$.shippingCost') IS NULL THEN 0.0 WHEN (record->>'$.shippingCost') = '' THEN NULL ELSE TRY_CAST((record->>'$.shippingCost') AS DOUBLE) END AS shippingCost, TRY_CAST((record->>'$.specialOrder') AS BOOLEAN) AS "specialOrder", (record->>'$.shortDescription') AS "shortDescription", (record->>'$.class') AS "class", (record->>'$.subclass') AS "subclass", (record->>'$.department') AS "department", (record->>'$.mpaaRating') AS "mpaaRating", (record->>'$.image') AS "image", (record->>'$.condition') AS "condition", (record->>'$.genre') AS "genre", (record->>'$.customerName') AS "customerName", regexp_replace((record->>'$.customerAge'), '^(-?[0-9]+)\.0+$', '\1') AS "customerAge", (record->>'$.customerGender') AS "customerGender", (record->>'$.customuerEmail') AS "customuerEmail", (record->>'$.customerCountry') AS "customerCountry", TRY_CAST((record->>'$.quantitySold') AS INTEGER) AS "quantitySold", (record->>'$.paymentMethod') AS "paymentMethod", TRY_CAST((record->>'$.totalPrice') AS DOUBLE) AS "totalPrice",
         epoch_ms(TRY_CAST((record->>'$.saleDate') AS BIGINT)) AS saleDate
  FROM json_sales_records WHERE json_valid(record) AND json_type(record) = 'OBJECT'),
month_rows AS (
  SELECT source, "sku", "name", "type", "startDate", "new", "active", "activeUpdateDate", "regularPrice", "salePrice", "priceUpdateDate", "digital", "preowned", "url", "productTemplate", "customerReviewCount", "customerReviewAverage", "customerTopRated", "format", "freeShipping", "shippingCost", "specialOrder", "shortDescription", "class", "subclass", "department", "mpaaRating", "image", "condition", "genre", "customerName", "customerAge", "customerGender", "customuerEmail", "customerCountry", "saleDate", "quantitySold", "paymentMethod", "totalPrice" FROM stg WHERE saleDate >= TIMESTAMP '2023-07-01 00:00:00' AND saleDate < TIMESTAMP '2023-08-01 00:00:00'
  UNION ALL SELECT source, "sku", "name", "type", "startDate", "new", "active", "activeUpdateDate", "regularPrice", "salePrice", "priceUpdateDate", "digital", "preowned", "url", "productTemplate", "customerReviewCount", "customerReviewAverage", "customerTopRated", "format", "freeShipping", "shippingCost", "specialOrder", "shortDescription", "class", "subclass", "department", "mpaaRating", "image", "condition", "genre", "customerName", "customerAge", "customerGender", "customuerEmail", "customerCountry", "saleDate", "quantitySold", "paymentMethod", "totalPrice" FROM csv WHERE saleDate >= TIMESTAMP '2023-07-01 00:00:00' AND saleDate < TIMESTAMP '2023-08-01 00:00:00'
  UNION ALL SELECT source, "sku", "name", "type", "startDate", "new", "active", "activeUpdateDate", "regularPrice", "salePrice", "priceUpdateDate", "digital", "preowned", "url", "productTemplate", "customerReviewCount", "customerReviewAverage", "customerTopRated", "format", "freeShipping", "shippingCost", "specialOrder", "shortDescription", "class", "subclass", "department", "mpaaRating", "image", "condition", "genre", "customerName", "customerAge", "customerGender", "customuerEmail", "customerCountry", "saleDate", "quantitySold", "paymentMethod", "totalPrice" FROM js WHERE saleDate >= TIMESTAMP '2023-07-01 00:00:00' AND saleDate < TIMESTAMP '2023-08-01 00:00:00'),
deduped AS (SELECT DISTINCT "sku", "name", "type", "startDate", "new", "active", "activeUpdateDate", "regularPrice", "salePrice", "priceUpdateDate", "digital", "preowned", "url", "productTemplate", "customerReviewCount", "customerReviewAverage", "customerTopRated", "format", "freeShipping", "shippingCost", "specialOrder", "shortDescription", "class", "subclass", "department", "mpaaRating", "image", "condition", "genre", "customerName", "customerAge", "customerGender", "customuerEmail", "customerCountry", "saleDate", "quantitySold", "paymentMethod", "totalPrice" FROM month_rows),
clean AS (
  SELECT "sku", "name", "type", "startDate", "new", "active", "activeUpdateDate", "regularPrice", "salePrice", "priceUpdateDate", "digital", "preowned", "url", "productTemplate", COALESCE(customerReviewCount, 0) AS customerReviewCount, "customerReviewAverage", "customerTopRated", COALESCE(format, 'NoFormat') AS format, "freeShipping", "shippingCost", "specialOrder", "shortDescription", "class", "subclass", "department", "mpaaRating", "image", "condition", COALESCE(genre, 'NoGenre') AS genre, regexp_replace(customerName, '^[\s\p{Z}\x0B]+|[\s\p{Z}\x0B]+$', '', 'g') AS customerName, CASE WHEN TRY_CAST(customerAge AS DOUBLE) = floor(TRY_CAST(customerAge AS DOUBLE)) THEN TRY_CAST(TRY_CAST(customerAge AS DOUBLE) AS INTEGER) END AS customerAge, lower(customerGender) AS customerGender, "customuerEmail", "customerCountry", "saleDate", "quantitySold", "paymentMethod", "totalPrice",
         CASE WHEN regularPrice IS NULL OR regularPrice = 0 THEN NULL
              ELSE ((regularPrice - salePrice) / regularPrice) * 100 END AS discount
  FROM deduped WHERE quantitySold > 0),
m AS (SELECT DISTINCT customerName, customerAge, customerGender, customuerEmail, customerCountry FROM clean)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY customerName NULLS FIRST, customerAge NULLS FIRST, customerGender NULLS FIRST,
                                  customuerEmail NULLS FIRST, customerCountry NULLS FIRST) AS BIGINT) AS customerID,
       customerName, customerAge, customerGender, customuerEmail, customerCountry
FROM m
