"""Jobs that read open records of ``record_store``: totals, pages, exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from syncwright.operators import paging as P
from syncwright.session import job, run_dir
from syncwright.sources.sinks import read_back, write_table
from syncwright.sources.tables import read_store

DEFAULT_PAGE = 1
DEFAULT_PAGE_SIZE = 100


@job
def open_total(spark: SparkSession, root: str) -> DataFrame:
    """The number of open records, reported next to every page."""
    return P.open_total(read_store(spark, root))


@job
def page_open_records(spark: SparkSession, root: str, page: int = DEFAULT_PAGE,
                      page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """One page of open records ordered by id, with the total."""
    return P.page(read_store(spark, root), page, page_size)


@job
def export_open_records(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write every open record to a folder as a table and return it as read."""
    rows = P.open_records(read_store(spark, root))
    path = write_table(rows, out_dir or f"{run_dir(spark, 'export_open_records')}/open_records")
    return read_back(spark, path, rows)


@job
def paged_export(spark: SparkSession, root: str, page_size: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """Every open record tagged with its page of ``page_size``."""
    return P.paged(read_store(spark, root), page_size)
