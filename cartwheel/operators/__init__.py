"""Pure DataFrame transformations: staging, dimensions, history, facts, reports,
KPIs, declared metrics, analyst queries and data-quality checks."""
