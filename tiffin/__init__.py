"""tiffin: a Spark-native warehouse for a food-delivery business.

Raw feeds (order, user and restaurant documents, the loyalty outbox, and the
courier and delivery API pulls) are staged, modelled as dimensions and a sales
fact, checked, and rolled up into a daily restaurant settlement and a monthly
courier ledger.

Importing the package starts no Spark session and touches no data; every job is
a function that takes a session or DataFrames.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
