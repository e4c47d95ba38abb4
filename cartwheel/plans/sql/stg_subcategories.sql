-- stg_subcategories: reference result in DuckDB SQL over the raw tables.
SELECT subcategory_id, subcategory_name, category_id FROM raw_subcategories
