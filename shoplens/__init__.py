"""shoplens: retail analytics and data-quality jobs for a small online shop, on Spark.

The library reads a shop's raw operational tables (customers, products, order
headers and order lines), audits them for the defects such tables collect, and
computes revenue, retention and report datasets from them. Every operator is a
function from DataFrames to a DataFrame built from native Spark expressions, so
Catalyst plans the work and it runs the same on a laptop or a large cluster.
"""

from shoplens.sources.tables import ShopTables, load_tables, read_shop_tables

__all__ = ["ShopTables", "load_tables", "read_shop_tables"]
__version__ = "0.1.0"
