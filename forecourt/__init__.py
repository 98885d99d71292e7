"""Load zipped CSV deliveries and derive retention features for vehicle dealers with Apache Spark."""

__version__ = "0.1.0"
