"""Analytics for a margin exchange on Apache Spark: order books, trades, rates, accounts and referrals."""

__version__ = "0.1.0"
