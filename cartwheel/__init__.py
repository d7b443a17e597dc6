"""cartwheel: e-commerce clickstream analytics on Spark.

Raw view, cart and purchase events go in; a cleaned fact table, product and
category dimensions, session and session-by-product funnel tables, rollups and
reports come out. Every operator is a function from DataFrames to a DataFrame
built from Spark's own expressions, so the same code runs on a laptop and on a
cluster.
"""

__version__ = "0.1.0"
