"""cartwheel: a commerce analytics warehouse built on Spark DataFrames.

Raw operational tables (customers, products, stores, the product taxonomy,
orders, order lines and a customer change log) are turned into cleaned
staging views, star and snowflake dimensions, a calendar, type 1 and type 2
customer history, order and line facts, reports, KPIs at any grain, declared
metrics, analyst queries and data-quality checks.

Layout:

- ``cartwheel.sources``: declared raw schemas, typed reads, CSV seeds and the
  stored tables of the session's catalog.
- ``cartwheel.functions``: column expressions shared by the operators
  (flags, surrogate keys, ratios, calendar helpers).
- ``cartwheel.operators``: pure DataFrame-to-DataFrame transformations.
- ``cartwheel.plans``: jobs that read the raw tables from a folder, run the
  operators and store their results.
- ``cartwheel.streaming``: Structured Streaming jobs over the raw tables.
"""

__version__ = "0.1.0"
