"""A layered weather data warehouse on Spark.

Daily JSON deliveries are flattened into staging tables, merged into base tables, tested, exposed as typed
views and aggregated into warehouse tables that feed alerts and dashboards.
"""

__version__ = "0.1.0"
