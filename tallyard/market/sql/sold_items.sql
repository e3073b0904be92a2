-- uses: first_loaded_items
SELECT DISTINCT * FROM first_loaded_items
