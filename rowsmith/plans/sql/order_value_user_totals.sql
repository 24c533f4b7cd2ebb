SELECT COUNT(*) AS cnt, COALESCE(SUM(quantity), 0)::BIGINT AS qty, COALESCE(SUM(quantity * unitprice), 0)::DECIMAL(38,2) AS value
FROM order_details
