"""orderlens: order and delivery analytics on Apache Spark.

The package turns raw order-line extracts into a validated staging layer, a
star schema with delivery, customer, product, location and shipping metrics,
headline KPI tables, data-quality reports, a dataset profile, model features,
and two gradient-boosted models (line sales and late-delivery risk).

Every operator is a function from DataFrames to a DataFrame, expressed with
the DataFrame API so that Catalyst can prune columns, push filters into the
Parquet scan, and pick join strategies.  Sub-packages:

- ``functions``  column expressions (date parsing, classification rules, rounding)
- ``sources``    raw schema, CSV extract parsing, table loads and publication
- ``operators``  staging, facts, dimensions, KPIs, checks, profiling, features, models
- ``plans``      end-to-end jobs that read a data folder and return a result
- ``streaming``  Structured Streaming jobs over arriving order-line messages
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
