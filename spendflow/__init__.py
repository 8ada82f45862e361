"""Expense-bill ETL on Spark: bills to line items, daily spend and warehouse loads."""

__version__ = "0.1.0"
