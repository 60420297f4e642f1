"""tremorlake: Spark-native loading and analysis of geolocated event feeds.

A feed endpoint answers one GeoJSON FeatureCollection per calendar window.
The package keeps the raw documents, flattens them into a typed staged
table, converts that into a warehouse table partitioned by year and day
and sorted by region, and runs profiling, reconciliation and seismology
queries on top.  Every step is a DataFrame transformation, so the same
code runs as a batch backfill or inside a Structured Streaming query.
"""

__all__ = ["schemas"]
