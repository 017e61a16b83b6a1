"""Retail credit-risk monitoring on Spark: separate market effects from loan quality."""

from loantide.settings import Settings

__all__ = ["Settings"]
