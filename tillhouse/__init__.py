"""Tillhouse transforms daily e-commerce file feeds into sales metrics on Apache Spark.

Files arrive in the *landing* zone, are loaded into typed *bronze* tables, filtered to the current deliveries in
*silver*, and joined and aggregated into *gold*, which serves a dashboard, a metrics layer and daily
summaries.
"""

__version__ = "0.1.0"
