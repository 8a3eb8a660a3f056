"""Order ingestion queries: file loading, validation, cleaning and splitting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from prepcast.config import N_FOLDS
from prepcast.jobs.ingest import OrderHistory, load_files
from prepcast.jobs.prepare import prepare_data
from prepcast.jobs.score import check_new_orders
from prepcast.operators import audits
from prepcast.operators.cleaning import parse_orders, valid_orders
from prepcast.operators.consistency import find_inconsistent_orders
from prepcast.operators.ordering import top_rows
from prepcast.operators.splits import split_at_random
from prepcast.plans.inputs import (
    load_clean_history,
    load_history_timeline,
    load_landed_files,
    load_raw_history,
    load_raw_new_orders,
)
from prepcast.sources.order_files import audit_files
from prepcast.sources.schemas import (
    INGEST_SEQ_COL,
    LABEL_COL,
    ORDER_FIELDS,
    PARSED_FIELDS,
    UNLABELLED_FIELDS,
)
from prepcast.sources.scratch import new_scratch_dir
from prepcast.sources.tables import read_table


def load_order_files(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Load the records of valid JSON exports as typed rows and quarantine invalid files."""
    return load_files(
        load_landed_files(spark, data_dir), new_scratch_dir(spark, "loaded"), strict
    )


def order_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each JSON export's validation status and any failure reason, so rejected files can be requested again."""
    return audit_files(load_landed_files(spark, data_dir))


def merge_order_files(spark: SparkSession, data_dir: str, n_runs: int = 2) -> DataFrame:
    """Return the stored history after merging the exports over ``n_runs`` runs, keeping the first record per order."""
    history = OrderHistory(new_scratch_dir(spark, "history"))
    history.start_from(load_raw_history(spark, data_dir))
    history.merge(load_landed_files(spark, data_dir), n_runs=n_runs)
    return history.orders()


def prepare_training_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean orders with their chronological split and return them as read back from storage."""
    prepared = prepare_data(
        spark,
        load_raw_history(spark, data_dir),
        new_scratch_dir(spark, "prepared").path,
    )
    return prepared.orders.select(*PARSED_FIELDS, "split")


def validate_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed, deduplicated orders to score."""
    fields = (name for name in PARSED_FIELDS if name != LABEL_COL)
    return check_new_orders(load_raw_new_orders(spark, data_dir)).rows.select(
        *fields, INGEST_SEQ_COL
    )


def null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in each required column of the history and new orders, before cleaning."""

    def audit_table(table: str, required_cols: tuple[str, ...]) -> DataFrame:
        null_counts_df = audits.count_nulls(
            read_table(spark, data_dir, table), required_cols
        )
        return null_counts_df.select(lit(table).alias("table_name"), "*")

    return audit_table("kitchen_orders", ORDER_FIELDS).union(
        audit_table("new_orders", UNLABELLED_FIELDS)
    )


def duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate orders, which record is kept, and whether the duplicates differ."""
    return audits.find_duplicates(load_raw_history(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid orders with no items, a non-positive subtotal, or a missing or unparseable timestamp."""
    return audits.count_quality_warnings(
        valid_orders(load_raw_history(spark, data_dir))
    )


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed by each cleaning rule and the rows remaining after it."""
    return audits.count_removals(load_raw_history(spark, data_dir))


def inconsistent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean orders whose label conflicts with their timestamps or whose UTC offset is unusual for the kitchen."""
    return find_inconsistent_orders(load_clean_history(spark, data_dir))


def first_orders(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Preview the first ``top`` clean orders by ingestion sequence, parsing item lists for those rows only."""
    first_keys_df = broadcast(
        top_rows(
            load_clean_history(spark, data_dir).select(INGEST_SEQ_COL),
            [INGEST_SEQ_COL],
            top,
        )
    )
    return parse_orders(
        load_raw_history(spark, data_dir).join(first_keys_df, INGEST_SEQ_COL)
    ).select("position", INGEST_SEQ_COL, *PARSED_FIELDS)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random split with exact sizes, for analyses that do not depend on time."""
    return split_at_random(load_clean_history(spark, data_dir).select("order_id"))


def time_series_folds(
    spark: SparkSession, data_dir: str, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign the train split to cross-validation folds that train on earlier orders and validate on later ones."""
    return load_history_timeline(spark, data_dir).fold_members(n_folds)
