"""storelens: online-shop analytics on Apache Spark.

The package turns stored shop data (customers, products and purchase lines,
keyed per shop) into sales KPIs, ABC product classes, RFM customer classes and
a daily revenue chart with a straight-line forecast. It also loads and upserts
connector data, decodes stored JSON reports and generates reproducible
synthetic order history. Everything is a function from DataFrames to
DataFrames; the caller owns the SparkSession.
"""

from storelens.model import Period

__all__ = ["Period"]
