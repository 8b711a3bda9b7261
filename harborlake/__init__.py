"""harborlake: container-port logistics analytics on Apache Spark.

Raw CSV feeds of container movements, shipments and customs decisions are
loaded, typed, validated into clean and quarantined rows, and served as a
star schema, daily KPI tables and operational reports.  Every step is a
DataFrame transformation, so Catalyst plans and distributes all of the work.
"""

__all__ = ["session", "schemas"]
