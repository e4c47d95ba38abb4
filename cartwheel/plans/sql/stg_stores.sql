-- stg_stores: reference result in DuckDB SQL over the raw tables.
SELECT store_id, store_name, store_type, address, city, state, country, region, manager,
       opened_date, coalesce(store_type = 'flagship', FALSE) AS is_flagship,
       coalesce(store_type = 'international', FALSE) AS is_international,
       CAST(year(opened_date) AS INTEGER) AS opened_year
FROM raw_stores
