"""Sales and inventory analytics for wholesale distributor feeds, on Spark.

Distributors deliver three daily feeds (sales lines, stock snapshots and the
customer master). The library turns them into typed raw tables, a star schema
(two facts, four dimensions) and three wide marts, and adds data-quality,
retail-rule, inventory and sales analytics on top. Every job is a lazy
DataFrame plan; only the sinks in :mod:`salesmart.plans.refresh` and the
export jobs write files.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
