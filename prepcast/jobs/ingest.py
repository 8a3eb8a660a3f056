"""Ingestion jobs that load landed order files into a table or merge them into the order history."""

import logging
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    when,
)

from prepcast.concurrency import run_concurrently
from prepcast.operators.cleaning import (
    has_keys,
    has_usable_label,
    parse_orders,
    valid_orders,
)
from prepcast.operators.lookups import anti_join_large_table
from prepcast.operators.ordering import first_per_key
from prepcast.operators.splits import Timeline
from prepcast.sources.folders import Folder
from prepcast.sources.journal import Journal
from prepcast.sources.order_exports import read_exports, unpack_files
from prepcast.sources.order_files import AUDIT_SCHEMA
from prepcast.sources.schemas import PARSED_FIELDS, PARSED_SCHEMA
from prepcast.sources.tables import read_parquet_dirs

log = logging.getLogger(__name__)


def load_files(files: DataFrame, output: Folder, strict: bool = False) -> DataFrame:
    """Write the parsed records from valid files to the ``orders`` table and return it.

    Invalid files are recorded in the ``rejected`` table with a reason, or fail the run if ``strict`` is set.
    """
    unpacked = unpack_files(files, strict=strict)
    orders, _ = run_concurrently(
        output.spark,
        lambda: (output / "orders").write_table(
            parse_orders(unpacked.records).drop("file_name")
        ),
        lambda: (output / "rejected").write_table(unpacked.rejected),
    )
    return orders


def load_export(spark: SparkSession, path: str) -> DataFrame:
    """Parse orders from a JSON export of any size and layout, with their position in the file as ``record_no``."""
    return parse_orders(read_exports(spark, path)).drop("file_name")


@dataclass(frozen=True)
class OrderHistory:
    """A persisted, deduplicated table that keeps the first record received for each order, even with an invalid label.

    Each run commits its new orders and its list of processed files atomically. Files from an interrupted run
    are picked up by the next one, so no order is lost or duplicated.
    """

    folder: Folder

    def _parts(self, table_name: str) -> list[str]:
        table_dirs = (
            entry.folder / table_name for entry in Journal(self.folder).newest_first()
        )
        return [table_dir.path for table_dir in table_dirs if table_dir.exists()]

    def orders(self) -> DataFrame:
        """Return the parsed orders with their source ``file_id``, which is null for the initial export."""
        return read_parquet_dirs(
            self.folder.spark, self._parts("orders"), f"{PARSED_SCHEMA}, file_id BIGINT"
        )

    def split(self) -> DataFrame:
        """Recompute the chronological split over the orders with a valid label."""
        return Timeline(
            self.orders().filter(has_usable_label()), is_stored=True
        ).split()

    def files(self) -> DataFrame:
        """Return the processed files. For rejected files, ``status`` gives the reason."""
        return read_parquet_dirs(self.folder.spark, self._parts("files"), AUDIT_SCHEMA)

    def runs(self) -> list[dict]:
        """Return the manifest of each run, oldest first."""
        return [entry.manifest() for entry in Journal(self.folder).newest_first()][::-1]

    def start_from(self, raw_orders: DataFrame) -> None:
        """Bootstrap the history from an export of raw orders. Do nothing if it is already initialised."""
        journal = Journal(self.folder)
        if journal.latest() is None:
            orders = valid_orders(raw_orders).select(
                *PARSED_FIELDS, lit(None).cast("long").alias("file_id")
            )
            entry = journal.begin()
            entry.commit(
                n_inserted=(entry.folder / "orders").write_table(orders).count()
            )

    def _pending(self, files: DataFrame) -> DataFrame:
        return files.join(self.files(), ["file_id", "file_name"], "left_anti")

    def merge(
        self, files: DataFrame, *, n_runs: int = 1, strict: bool = False
    ) -> list[dict]:
        """Insert new orders from unprocessed files and return a report for each run.

        A backlog can be processed in ``n_runs`` batches of roughly equal size, oldest first, so an interruption
        loses at most one batch of work. Each run reads only its own range of file IDs.
        """
        fractions = [run / n_runs for run in range(1, n_runs)]
        quantiles_expr = (
            percentile_approx("file_id", fractions) if fractions else array()
        )
        min_id, split_ids, max_id = (
            self._pending(files)
            .agg(F.min("file_id"), quantiles_expr, F.max("file_id"))
            .first()
        )
        boundaries = [] if min_id is None else sorted({min_id - 1, *split_ids, max_id})
        range_filters = (
            col("file_id").between(prev_end + 1, end)
            for prev_end, end in pairwise(boundaries)
        )
        return [
            self._run(self._pending(files.filter(in_range)), strict)
            for in_range in range_filters
        ]

    def _run(self, files: DataFrame, strict: bool) -> dict:
        unpacked = unpack_files(files, strict=strict)
        deduplicated = first_per_key(
            unpacked.records.filter(has_keys()),
            ["order_id"],
            ["file_id", "file_name", "record_no"],
        )
        new_orders = parse_orders(
            anti_join_large_table(deduplicated, self.orders(), "order_id")
        ).select(*PARSED_FIELDS, "file_id")
        is_valid = col("status") == "ok"
        counts = [
            count("*"),
            count_if(~is_valid),
            F.sum(when(is_valid, col("n_records"))),
        ]
        entry = Journal(self.folder).begin()
        n_inserted, (n_files, n_rejected, n_records) = run_concurrently(
            self.folder.spark,
            lambda: (entry.folder / "orders").write_table(new_orders).count(),
            lambda: (entry.folder / "files")
            .write_table(unpacked.audit)
            .agg(*counts)
            .first(),
        )
        n_ignored = (n_records or 0) - n_inserted
        report = {
            "n_files": n_files,
            "n_rejected_files": n_rejected,
            "n_inserted": n_inserted,
            "n_ignored": n_ignored,
        }
        entry.commit(**report)
        log.info("merged order files: %s", report)
        return report
