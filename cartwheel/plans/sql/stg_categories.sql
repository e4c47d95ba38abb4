-- stg_categories: reference result in DuckDB SQL over the raw tables.
SELECT category_id, category_name, category_description FROM raw_categories
