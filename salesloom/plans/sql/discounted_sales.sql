SELECT id, sku, regularPrice, salePrice, shippingCost, quantitySold, totalPrice, discount,
       customerID, paymentMethodID, dateID
FROM dw_fact_sales WHERE discount > 0 ORDER BY id LIMIT 100
