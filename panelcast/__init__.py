"""Monthly retail demand forecasting on Spark.

Aggregates daily sales into a dense (shop, item, month) panel, adds lag, encoding and item name
features, and trains regressors to forecast next month's units for a list of shop-item pairs.
"""

__version__ = "0.1.0"
