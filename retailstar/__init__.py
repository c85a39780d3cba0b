"""retailstar: a Spark-native sales warehouse on a star schema.

The library loads the raw retail feeds (sales lines, customers, stores,
products), checks them against the warehouse's declared keys and types,
builds the sales fact with exact line totals and profit, and answers the
standard revenue, product, store and customer analyses on top of it.

Every analysis is a plain ``DataFrame -> DataFrame`` function built from
Spark's own operators; :mod:`retailstar.jobs` wraps each one as a job that
reads the feeds from a folder.
"""

__all__ = ["jobs", "session"]
