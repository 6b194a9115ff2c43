SELECT * FROM raw_seller_extracts
QUALIFY extracted_at = max(extracted_at) OVER ()
