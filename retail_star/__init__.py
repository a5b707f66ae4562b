"""Retail star-schema engine on Spark.

Turns landed, paginated JSON responses of a grocery-delivery API into store and
product dimensions, builds sales facts from recorded point-of-sale rows or from
repeatable simulated draws, reports on them, and publishes all four tables as
spreadsheet-friendly CSV. Every operator is a plain DataFrame function made of
built-in Spark expressions.

Layout:
    sources     reading the raw tables and landed feeds; CSV and table sinks
    functions   column expressions (JSON values, prices, draws, times)
    operators   reusable DataFrame operators (stop rules, keep-first, dense ids, as-of join)
    plans       the named jobs composed from operators
    streaming   Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
