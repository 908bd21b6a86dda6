"""Ad-log analytics, taxi-trip analytics and click-through models on Apache Spark."""

__version__ = "0.1.0"
