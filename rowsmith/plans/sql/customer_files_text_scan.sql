SELECT file_name, value FROM customer_lines
