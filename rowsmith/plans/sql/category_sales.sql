SELECT p.categoryid, COALESCE(c.category_name, 'No Category') AS category_name, COUNT(*) AS lines,
       CAST(COALESCE(SUM(d.unitprice * d.quantity * (1 - d.discount)), 0) AS DECIMAL(38,6)) AS net_sales
FROM order_details d JOIN products p ON d.productid = p.productid
LEFT JOIN categories c ON p.categoryid = c.category_id
GROUP BY p.categoryid, c.category_name
