WITH m AS (
  SELECT topic, "partition", "offset",
         CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
  FROM order_messages),
t AS (SELECT topic, "partition", "offset", CASE WHEN json_type(v) = 'OBJECT' THEN v END AS j FROM m)
SELECT topic, "partition", "offset",
  j->>'$.sku' AS "sku",
  j->>'$.name' AS "name",
  j->>'$.type' AS "type",
  j->>'$.startDate' AS "startDate",
  j->>'$.new' AS "new",
  j->>'$.active' AS "active",
  j->>'$.activeUpdateDate' AS "activeUpdateDate",
  j->>'$.regularPrice' AS "regularPrice",
  j->>'$.salePrice' AS "salePrice",
  j->>'$.priceUpdateDate' AS "priceUpdateDate",
  j->>'$.digital' AS "digital",
  j->>'$.preowned' AS "preowned",
  j->>'$.url' AS "url",
  j->>'$.productTemplate' AS "productTemplate",
  j->>'$.customerReviewCount' AS "customerReviewCount",
  j->>'$.customerReviewAverage' AS "customerReviewAverage",
  j->>'$.customerTopRated' AS "customerTopRated",
  j->>'$.format' AS "format",
  j->>'$.freeShipping' AS "freeShipping",
  j->>'$.shippingCost' AS "shippingCost",
  j->>'$.specialOrder' AS "specialOrder",
  j->>'$.shortDescription' AS "shortDescription",
  j->>'$.pclass' AS "pclass",
  j->>'$.subclass' AS "subclass",
  j->>'$.department' AS "department",
  j->>'$.mpaaRating' AS "mpaaRating",
  j->>'$.image' AS "image",
  j->>'$.condition' AS "condition",
  j->>'$.genre' AS "genre",
  j->>'$.customerName' AS "customerName",
  j->>'$.customerAge' AS "customerAge",
  j->>'$.customerGender' AS "customerGender",
  j->>'$.customuerEmail' AS "customuerEmail",
  j->>'$.customerCountry' AS "customerCountry",
  CASE WHEN json_type(j, '$.location') = 'OBJECT' THEN {'lat': TRY_CAST(j->>'$.location.lat' AS DOUBLE), 'lon': TRY_CAST(j->>'$.location.lon' AS DOUBLE)} END AS location,
  j->>'$.saleDate' AS "saleDate",
  j->>'$.quantitySold' AS "quantitySold",
  j->>'$.paymentMethod' AS "paymentMethod",
  j->>'$.totalPrice' AS "totalPrice"
FROM t
