WITH
stg_pre AS (SELECT saleDate, trim(regexp_replace(saleDate, ' +', ' ', 'g')) AS fd FROM staging_sales),
csv_split AS (
  SELECT file_name, line_no, line, regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,"]*)', 1) AS f
  FROM csv_sales_lines WHERE line_no <> 1 AND line <> 'sku,name,type,startDate,new,active,activeUpdateDate,regularPrice,salePrice,priceUpdateDate,digital,preowned,url,productTemplate,customerReviewCount,customerReviewAverage,customerTopRated,format,freeShipping,shippingCost,specialOrder,shortDescription,class,subclass,department,mpaaRating,image,condition,genre,customerName,customerAge,customerGender,customuerEmail,customerCountry,saleDate,quantitySold,paymentMethod,totalPrice'),
csv_flag AS (SELECT *, len(f) = 38 AND array_to_string(f, ',') = line AS ok FROM csv_split),
jv AS (SELECT CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT' THEN record END AS j FROM json_sales_records),
mv AS (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM order_messages),
mj AS (SELECT CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM mv)
SELECT 'staging' AS source, saleDate AS raw, CASE WHEN regexp_matches(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$') AND list_position(['janv','févr','mars','avr','mai','juin','juil','août','sept','oct','nov','déc'], regexp_extract(fd, '^(\S+) ', 1)) > 0 AND TRY_CAST(regexp_extract(fd, ' ([0-9]{1,2}):', 1) AS INT) BETWEEN 1 AND 12 THEN TRY_CAST(format('{:04d}-{:02d}-{:02d} {:02d}:{:02d}:00',
      TRY_CAST(regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 3) AS INT),
      list_position(['janv','févr','mars','avr','mai','juin','juil','août','sept','oct','nov','déc'], regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 1)),
      TRY_CAST(regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 2) AS INT),
      TRY_CAST(regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 4) AS INT) % 12
        + CASE WHEN regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 6) = 'PM' THEN 12 ELSE 0 END,
      TRY_CAST(regexp_extract(fd, '^(\S+) ([0-9]{1,2}) ([0-9]{4}) ([0-9]{1,2}):([0-9]{2})(AM|PM)$', 5) AS INT)) AS TIMESTAMP) END AS sale_time FROM stg_pre
UNION ALL SELECT 'csv', CASE WHEN ok THEN NULLIF(CASE WHEN f[35] LIKE '"%' THEN replace(f[35][2:-2], '""', '"') ELSE f[35] END, '') END, CASE WHEN ok THEN CASE WHEN regexp_matches(NULLIF(CASE WHEN f[35] LIKE '"%' THEN replace(f[35][2:-2], '""', '"') ELSE f[35] END, ''), '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$') THEN TRY_CAST(NULLIF(CASE WHEN f[35] LIKE '"%' THEN replace(f[35][2:-2], '""', '"') ELSE f[35] END, '') AS TIMESTAMP) END END FROM csv_flag
UNION ALL SELECT 'json', (j->>'$.saleDate'), epoch_ms(TRY_CAST((j->>'$.saleDate') AS BIGINT)) FROM jv
UNION ALL SELECT 'stream', (j->>'$.saleDate'),
       CASE WHEN regexp_matches((j->>'$.saleDate'), '^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$')
            THEN TRY_CAST(format('{}-{}-{} {}:00', substr((j->>'$.saleDate'), 7, 4), substr((j->>'$.saleDate'), 1, 2),
                                 substr((j->>'$.saleDate'), 4, 2), substr((j->>'$.saleDate'), 12, 5)) AS TIMESTAMP) END FROM mj
