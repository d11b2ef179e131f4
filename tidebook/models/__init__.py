"""Statistical models of traders and order books, fitted with Spark aggregations and MLlib."""
