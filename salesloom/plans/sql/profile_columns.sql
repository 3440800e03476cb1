SELECT column_name, data_type, non_null, row_count FROM (
  SELECT UNNEST([
    {'column_name': 'sku', 'data_type': 'bigint', 'non_null': COUNT(sku)},
    {'column_name': 'name', 'data_type': 'string', 'non_null': COUNT(name)},
    {'column_name': 'type', 'data_type': 'string', 'non_null': COUNT(type)},
    {'column_name': 'startDate', 'data_type': 'string', 'non_null': COUNT(startDate)},
    {'column_name': 'new', 'data_type': 'boolean', 'non_null': COUNT(new)},
    {'column_name': 'active', 'data_type': 'boolean', 'non_null': COUNT(active)},
    {'column_name': 'activeUpdateDate', 'data_type': 'string', 'non_null': COUNT(activeUpdateDate)},
    {'column_name': 'regularPrice', 'data_type': 'double', 'non_null': COUNT(regularPrice)},
    {'column_name': 'salePrice', 'data_type': 'double', 'non_null': COUNT(salePrice)},
    {'column_name': 'priceUpdateDate', 'data_type': 'string', 'non_null': COUNT(priceUpdateDate)},
    {'column_name': 'digital', 'data_type': 'boolean', 'non_null': COUNT(digital)},
    {'column_name': 'preowned', 'data_type': 'boolean', 'non_null': COUNT(preowned)},
    {'column_name': 'url', 'data_type': 'string', 'non_null': COUNT(url)},
    {'column_name': 'productTemplate', 'data_type': 'string', 'non_null': COUNT(productTemplate)},
    {'column_name': 'customerReviewCount', 'data_type': 'int', 'non_null': COUNT(customerReviewCount)},
    {'column_name': 'customerReviewAverage', 'data_type': 'double', 'non_null': COUNT(customerReviewAverage)},
    {'column_name': 'customerTopRated', 'data_type': 'boolean', 'non_null': COUNT(customerTopRated)},
    {'column_name': 'format', 'data_type': 'string', 'non_null': COUNT(format)},
    {'column_name': 'freeShipping', 'data_type': 'boolean', 'non_null': COUNT(freeShipping)},
    {'column_name': 'shippingCost', 'data_type': 'string', 'non_null': COUNT(shippingCost)},
    {'column_name': 'specialOrder', 'data_type': 'boolean', 'non_null': COUNT(specialOrder)},
    {'column_name': 'shortDescription', 'data_type': 'string', 'non_null': COUNT(shortDescription)},
    {'column_name': 'class', 'data_type': 'string', 'non_null': COUNT(class)},
    {'column_name': 'subclass', 'data_type': 'string', 'non_null': COUNT(subclass)},
    {'column_name': 'department', 'data_type': 'string', 'non_null': COUNT(department)},
    {'column_name': 'mpaaRating', 'data_type': 'string', 'non_null': COUNT(mpaaRating)},
    {'column_name': 'image', 'data_type': 'string', 'non_null': COUNT(image)},
    {'column_name': 'condition', 'data_type': 'string', 'non_null': COUNT(condition)},
    {'column_name': 'genre', 'data_type': 'string', 'non_null': COUNT(genre)},
    {'column_name': 'customerName', 'data_type': 'string', 'non_null': COUNT(customerName)},
    {'column_name': 'customerAge', 'data_type': 'string', 'non_null': COUNT(customerAge)},
    {'column_name': 'customerGender', 'data_type': 'string', 'non_null': COUNT(customerGender)},
    {'column_name': 'customuerEmail', 'data_type': 'string', 'non_null': COUNT(customuerEmail)},
    {'column_name': 'customerCountry', 'data_type': 'string', 'non_null': COUNT(customerCountry)},
    {'column_name': 'saleDate', 'data_type': 'string', 'non_null': COUNT(saleDate)},
    {'column_name': 'quantitySold', 'data_type': 'int', 'non_null': COUNT(quantitySold)},
    {'column_name': 'paymentMethod', 'data_type': 'string', 'non_null': COUNT(paymentMethod)},
    {'column_name': 'totalPrice', 'data_type': 'double', 'non_null': COUNT(totalPrice)}
  ], recursive := true), CAST(COUNT(*) AS BIGINT) AS row_count
  FROM staging_sales)
