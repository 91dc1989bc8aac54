"""Load Parquet into search indexes and wide-column tables, with Spark doing all the data work."""

from keystow.errors import ConcurrentLoad, LoadRefused
from keystow.loaders import load_backlog, load_cells, load_index
from keystow.session import get_session
from keystow.sources.catalog import CatalogTable
from keystow.sources.cell_table import CellTable
from keystow.sources.search_index import IndexOptions, SearchIndex
from keystow.sources.target import Delivery

__all__ = [
    "CatalogTable",
    "CellTable",
    "ConcurrentLoad",
    "Delivery",
    "IndexOptions",
    "LoadRefused",
    "SearchIndex",
    "get_session",
    "load_backlog",
    "load_cells",
    "load_index",
]
