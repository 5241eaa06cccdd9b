"""Inventory analytics on Spark.

Cleans per-warehouse stock reports, consolidates them with a product master
and hand-kept catalogs, keeps one write-once snapshot per day, and builds
ranked line reports, daily deltas, stock trends, search keywords, validated
nested JSON feeds and data-quality audits as DataFrame jobs.
"""

__version__ = "0.1.0"

REFERENCE_WAREHOUSE = "VES"
