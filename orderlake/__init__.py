"""orderlake: a Spark-native analytics engine for an online shop's order data.

It stages the shop's Parquet extracts, builds an order fact table, a
segmented customer dimension and a daily sales mart, runs data tests and
contract checks on them, and keeps marts and quality counts current from
streams. Everything runs as Spark DataFrame plans over whole tables.
"""

__version__ = "0.1.0"
