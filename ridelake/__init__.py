"""ridelake: a ride-hailing analytics library on Apache Spark.

Raw operational tables (trips, payments, drivers, riders, cities and driver
status events) are landed append-only, staged into typed and deduplicated
tables, rolled up into an intermediate layer and published as a star schema
(`facts_trips`, `dim_drivers`, `dim_riders`, `dim_cities`). Data-quality checks
gate each layer, and reports, monitoring jobs, streaming jobs and models are
built on the same DataFrame operators.

Every transform takes and returns DataFrames; jobs that read or write storage
take their paths as arguments.
"""

__all__ = ["session"]
