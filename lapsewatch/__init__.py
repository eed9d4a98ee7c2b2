"""Subscription churn analytics on Spark: from raw payments and listening logs to a ranked contact list."""

__version__ = "0.1.0"
