"""cabstar: taxi trip ETL, star schema and reporting on Apache Spark.

Raw trip records are cleaned and de-duplicated, modelled as a star schema in
Parquet, registered in the Spark catalog, and summarised by revenue, tipping,
trend, quality and dashboard reports. Every step is a DataFrame or Spark SQL
plan, so it runs unchanged from a laptop to a large cluster.
"""

__version__ = "0.1.0"
