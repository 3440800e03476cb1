WITH p AS (
    SELECT * FROM dw_products
    QUALIFY row_number() OVER (
        PARTITION BY sku
        ORDER BY priceUpdateDate DESC NULLS LAST, activeUpdateDate DESC NULLS LAST,
                 name NULLS FIRST, url NULLS FIRST, productTemplate NULLS FIRST, shortDescription NULLS FIRST,
                 mpaaRating NULLS FIRST, image NULLS FIRST, condition NULLS FIRST, startDate NULLS FIRST,
                 "new" NULLS FIRST, active NULLS FIRST, digital NULLS FIRST, preowned NULLS FIRST,
                 customerTopRated NULLS FIRST, freeShipping NULLS FIRST, specialOrder NULLS FIRST,
                 customerReviewCount NULLS FIRST, customerReviewAverage NULLS FIRST, typeID NULLS FIRST,
                 formatID NULLS FIRST, classID NULLS FIRST, subclassID NULLS FIRST, departmentID NULLS FIRST,
                 genreID NULLS FIRST) = 1
), l AS (
    SELECT dimension, id, min(value) AS value FROM dw_lookups GROUP BY dimension, id
), c AS (
    SELECT * FROM dw_customers
    QUALIFY row_number() OVER (
        PARTITION BY customerID
        ORDER BY customerName NULLS FIRST, customerAge NULLS FIRST, customerGender NULLS FIRST,
                 customuerEmail NULLS FIRST, customerCountry NULLS FIRST) = 1
), d AS (
    SELECT dateID, min(saleDate) AS saleDate FROM dw_dates GROUP BY dateID
)
SELECT f.id, f.sku, p.name, t.value AS type, fo.value AS format, cl.value AS class, su.value AS subclass,
       de.value AS department, ge.value AS genre, p.url, p.productTemplate, p.shortDescription, p.mpaaRating,
       p.image, p.condition, p.startDate, p.activeUpdateDate, p.priceUpdateDate, p."new", p.active, p.digital,
       p.preowned, p.customerTopRated, p.freeShipping, p.specialOrder, p.customerReviewCount,
       p.customerReviewAverage, c.customerName, c.customerAge, c.customerGender, c.customuerEmail,
       c.customerCountry, d.saleDate, pm.value AS paymentMethod, f.regularPrice, f.salePrice, f.shippingCost,
       f.quantitySold, f.totalPrice, f.discount
FROM dw_fact_sales f
LEFT JOIN p ON p.sku = f.sku
LEFT JOIN l t ON t.dimension = 'type' AND t.id = p.typeID
LEFT JOIN l fo ON fo.dimension = 'format' AND fo.id = p.formatID
LEFT JOIN l cl ON cl.dimension = 'class' AND cl.id = p.classID
LEFT JOIN l su ON su.dimension = 'subclass' AND su.id = p.subclassID
LEFT JOIN l de ON de.dimension = 'department' AND de.id = p.departmentID
LEFT JOIN l ge ON ge.dimension = 'genre' AND ge.id = p.genreID
LEFT JOIN l pm ON pm.dimension = 'paymentMethod' AND pm.id = f.paymentMethodID
LEFT JOIN c ON c.customerID = f.customerID
LEFT JOIN d ON d.dateID = f.dateID
