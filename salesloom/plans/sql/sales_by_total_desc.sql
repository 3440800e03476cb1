SELECT id, sku, regularPrice, salePrice, shippingCost, quantitySold, totalPrice, discount,
       customerID, paymentMethodID, dateID
FROM dw_fact_sales
ORDER BY totalPrice DESC NULLS LAST, id
