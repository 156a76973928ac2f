"""Motor-racing analytics warehouse on Spark.

Ingests weekly deliveries of raw racing data into a processed Parquet layer,
derives race results, standings and position-based points, and ranks the
dominant drivers and teams, using Spark's DataFrame and SQL APIs.
"""

__version__ = "0.1.0"
