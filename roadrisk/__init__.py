"""Road-damage hotspots and risk-aware routing on Apache Spark."""

__version__ = "0.1.0"
