"""carepath: batch and streaming analytics for hospital encounter data on Spark.

Raw encounter, patient, physician and code tables become a staged feed, an
enriched encounter fact table and reporting marts, all as DataFrame
functions on Spark's built-in operators.
"""

__version__ = "0.1.0"
