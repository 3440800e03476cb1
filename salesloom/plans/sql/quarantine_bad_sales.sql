WITH
stg_pre AS (SELECT *, trim(regexp_replace(saleDate, ' +', ' ', 'g')) AS fd FROM staging_sales),
stg AS (SELECT 'staging' AS source, NULL::VARCHAR AS file_name, NULL::BIGINT AS position, sku,
               CASE WHEN regexp_matches(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$') AND list_position(['janv','févr','mars','avr','mai','juin','juil','août','sept','oct','nov','déc'], regexp_extract(fd, '^(\S+) ', 1)) > 0 AND TRY_CAST(regexp_extract(fd, ' ([0-9]{1,2}):', 1) AS INT) BETWEEN 1 AND 12 THEN TRY_CAST(format('{:04d}-{:02d}-{:02d} {:02d}:{:02d}:00',
      TRY_CAST(regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 3) AS INT),
      list_position(['janv','févr','mars','avr','mai','juin','juil','août','sept','oct','nov','déc'], regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 1)),
      TRY_CAST(regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 2) AS INT),
      TRY_CAST(regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 4) AS INT) % 12
        + CASE WHEN regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 6) = 'PM' THEN 12 ELSE 0 END,
      TRY_CAST(regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 5) AS INT)) AS TIMESTAMP) END AS sale_time, quantitySold, customerAge, customuerEmail, FALSE AS malformed
        FROM stg_pre),
csv_split AS (
  SELECT file_name, line_no, line, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS f
  FROM csv_sales_lines WHERE line_no <> 1 AND line <> 'sku,name,type,startDate,new,active,activeUpdateDate,regularPrice,salePrice,priceUpdateDate,digital,preowned,url,productTemplate,customerReviewCount,customerReviewAverage,customerTopRated,format,freeShipping,shippingCost,specialOrder,shortDescription,class,subclass,department,mpaaRating,image,condition,genre,customerName,customerAge,customerGender,customuerEmail,customerCountry,saleDate,quantitySold,paymentMethod,totalPrice'),
csv_flag AS (SELECT *, len(f) = 38 AND array_to_string(f, ',') = line AS ok FROM csv_split),
csv AS (SELECT 'csv' AS source, file_name, line_no AS position,
               CASE WHEN ok THEN TRY_CAST(NULLIF(CASE WHEN f[1] LIKE '"%' THEN replace(f[1][2:-2], '""', '"') ELSE f[1] END, '') AS BIGINT) END AS sku,
               CASE WHEN ok THEN CASE WHEN regexp_matches(NULLIF(CASE WHEN f[35] LIKE '"%' THEN replace(f[35][2:-2], '""', '"') ELSE f[35] END, ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(NULLIF(CASE WHEN f[35] LIKE '"%' THEN replace(f[35][2:-2], '""', '"') ELSE f[35] END, '') AS TIMESTAMP) END END AS sale_time,
               CASE WHEN ok THEN TRY_CAST(NULLIF(CASE WHEN f[36] LIKE '"%' THEN replace(f[36][2:-2], '""', '"') ELSE f[36] END, '') AS INTEGER) END AS quantitySold,
               CASE WHEN ok THEN NULLIF(CASE WHEN f[31] LIKE '"%' THEN replace(f[31][2:-2], '""', '"') ELSE f[31] END, '') END AS customerAge,
               CASE WHEN ok THEN NULLIF(CASE WHEN f[33] LIKE '"%' THEN replace(f[33][2:-2], '""', '"') ELSE f[33] END, '') END AS customuerEmail, NOT ok AS malformed
        FROM csv_flag),
jv AS (SELECT file_name, record_no, CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT' THEN record END AS j
       FROM json_sales_records),
js AS (SELECT 'json' AS source, file_name, record_no AS position, TRY_CAST((j->>'$.sku') AS BIGINT) AS sku,
              epoch_ms(TRY_CAST((j->>'$.saleDate') AS BIGINT)) AS sale_time,
              TRY_CAST((j->>'$.quantitySold') AS INTEGER) AS quantitySold,
              regexp_replace((j->>'$.customerAge'), '^(-?[0-9]+)\.0+$', '\1') AS customerAge,
              (j->>'$.customuerEmail') AS customuerEmail, j IS NULL AS malformed
       FROM jv),
allrows AS (SELECT * FROM stg UNION ALL SELECT * FROM csv UNION ALL SELECT * FROM js)
SELECT source, file_name, position, NULL::BIGINT AS sku, 'malformed' AS reason FROM allrows WHERE malformed
UNION ALL SELECT source, file_name, position, sku, 'bad_sale_date' FROM allrows WHERE NOT malformed AND sale_time IS NULL
UNION ALL SELECT source, file_name, position, sku, 'bad_quantity' FROM allrows WHERE NOT malformed AND (quantitySold IS NULL OR quantitySold <= 0)
UNION ALL SELECT source, file_name, position, sku, 'bad_age' FROM allrows WHERE NOT malformed AND (customerAge IS NOT NULL AND (TRY_CAST(customerAge AS DOUBLE) IS NULL OR TRY_CAST(customerAge AS DOUBLE) <> floor(TRY_CAST(customerAge AS DOUBLE))))
UNION ALL SELECT source, file_name, position, sku, 'missing_email' FROM allrows WHERE NOT malformed AND customuerEmail IS NULL
