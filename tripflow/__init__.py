"""Trip analytics on Apache Spark.

Raw monthly trip files and hourly weather (Parquet and CSV mixed in one
folder) are ingested into bronze tables, enriched into a date-partitioned
silver table of trips with their weather, zones and duration, and rolled up
into gold tables of fare, tip, duration, distance, weather and
revenue-per-minute statistics.

Subpackages:

* ``tripflow.sources``   - folder scans, format choice and the table store.
* ``tripflow.functions`` - column expressions shared by every job.
* ``tripflow.operators`` - DataFrame -> DataFrame building blocks.
* ``tripflow.plans``     - jobs that read the raw tables and run the operators.
* ``tripflow.streaming`` - Structured Streaming versions of the ingest jobs.
* ``tripflow.cli``       - command line for the layer refresh and the raw schema.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
