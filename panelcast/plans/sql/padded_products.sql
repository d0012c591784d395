-- The product names with seven-character pack codes.
SELECT if(length(pack_id) < 7, lpad(pack_id, 7, '0'), pack_id) AS packid, prd_desc
FROM product_names
