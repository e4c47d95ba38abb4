-- check_subcategory_category: reference result in DuckDB SQL over the raw tables.
SELECT subcategory_id, category_id FROM raw_subcategories s
WHERE category_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM raw_categories c WHERE c.category_id = s.category_id)
