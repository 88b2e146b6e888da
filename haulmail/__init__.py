"""Freight email analytics on Spark: find the best contact for each carrier and score confidence."""

from haulmail.settings import Settings, Thresholds
from haulmail.sources.warehouse import CatalogWarehouse, FolderWarehouse, Warehouse

__all__ = ["CatalogWarehouse", "FolderWarehouse", "Settings", "Thresholds", "Warehouse"]
