SELECT productid, starts_with(productname, 'S') AS starts_s, contains(productname, 'e') AS has_e,
       length(quantityperunit) = 0 AS qpu_empty
FROM products
