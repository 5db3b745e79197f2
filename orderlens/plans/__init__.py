"""End-to-end jobs: each takes a session and a data folder and returns a DataFrame.

A data folder holds one Parquet file per input table (``order_lines``,
``line_arrivals``, ``extract_lines``).  Jobs compose the operators lazily; the
caller decides when to act on the result.
"""
