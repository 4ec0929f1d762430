"""Reading and writing the shop tables and result datasets."""

from shoplens.sources.schemas import SHOP_SCHEMAS
from shoplens.sources.tables import ShopTables, load_tables, read_shop_tables, read_table
from shoplens.sources.workspace import job_dir

__all__ = ["SHOP_SCHEMAS", "ShopTables", "job_dir", "load_tables", "read_shop_tables", "read_table"]
