WITH big AS (SELECT discount, unitprice * quantity AS amount FROM order_details WHERE quantity > 1)
SELECT discount, COUNT(*) AS lines, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount_sum FROM big GROUP BY discount
