"""Find suspicious accounts in a bank's transfer ledger with Apache Spark."""

__version__ = "0.1.0"
