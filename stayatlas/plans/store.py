"""Jobs that load, export, clean and audit the hotel store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayatlas.concurrency import together
from stayatlas.functions.record import has_real_url
from stayatlas.operators import history, records
from stayatlas.operators.documents import validate_lines
from stayatlas.operators.joins import within_range_of
from stayatlas.plans.row_counts import check_row_count
from stayatlas.schemas import FIELDS, OK
from stayatlas.sources.inputs import read_input
from stayatlas.sources.json_lines import export_documents, read_documents
from stayatlas.sources.scratch import materialize
from stayatlas.sources.table import Workspace


def load_document_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append JSON lines that pass schema validation to a hotel table and quarantine the rest.

    The load is idempotent on ``line_id``. Returns the stored row for each input line with its
    ``verdict`` and, if that is 'ok', the 19 parsed fields.
    """
    lines = read_input(spark, data_dir, "doc_lines", spread=True)
    workspace = Workspace(spark, out_dir)
    is_valid = F.col("verdict") == OK
    validated = materialize(validate_lines(lines))
    in_id_range = within_range_of(validated, "line_id")

    def append_new_rows(table_name: str, df: DataFrame) -> DataFrame:
        table = workspace.table(table_name, df.schema)
        table.append(df.join(table.read().where(in_id_range), "line_id", "left_anti"))
        return table.read().where(in_id_range)

    accepted, rejected = together(
        spark,
        lambda: append_new_rows("loaded_docs", validated.where(is_valid).drop("body")),
        lambda: append_new_rows(
            "refused_lines", validated.where(~is_valid).drop(*FIELDS)
        ),
    )
    stored = accepted.unionByName(rejected, allowMissingColumns=True)
    stored = stored.join(validated.select("line_id"), "line_id", "left_semi")
    stored_once = stored.groupBy("line_id").count().where("count = 1")
    check_row_count("loading lines", *together(spark, lines.count, stored_once.count))
    return stored.select("line_id", "verdict", *FIELDS)


def export_document_lines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the store as JSON Lines, partitioned by run, and return the data read back.

    Null fields are omitted, as are NaN and infinity, which JSON cannot represent. Re-exporting to
    the same path appends only the missing docs.
    """
    docs = read_input(spark, data_dir, "hotel_docs")
    export_dir = Workspace(spark, out_dir).path("documents")
    export_documents(docs, export_dir)
    exported = read_documents(spark, export_dir)
    check_row_count("exporting docs", docs.count(), exported.count())
    return exported


def compact_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate docs by URL and store the latest; docs without a real URL go to a separate table.

    The retained doc is unchanged, including its sentinel values. ``copies`` is the number of docs
    for the URL, and ``first_stored_at`` is their earliest ``stored_at``.
    """
    docs = read_input(spark, data_dir, "hotel_docs")
    workspace = Workspace(spark, out_dir)
    workspace.publish("docs_without_url", docs.where(~has_real_url()))
    return workspace.publish("compacted_docs", records.compact(docs))


def decode_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode sentinel values into nulls and statuses, and parse price labels into numbers.

    Returns one row per doc, safe to aggregate. Ratings outside 0 to 10 and invalid coordinates also
    become null; a placeholder keeps only its ``page_status``.
    """
    return records.decode_sentinels(read_input(spark, data_dir, "hotel_docs"))


def hotel_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the SCD Type 2 history of each hotel's name, rating and price.

    A version spans consecutive docs with the same three values, so reverting to earlier values
    starts a new version. The current version has a null ``valid_to``.
    """
    versions = history.versions(read_input(spark, data_dir, "hotel_docs"))
    return Workspace(spark, out_dir).publish("hotel_history", versions)


def run_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the hotels that each run added, removed or changed, and the fields that changed.

    Uses the latest doc per URL within each run. Pictures are compared as sets. The first run has
    no predecessor and produces no rows.
    """
    return history.diff_consecutive_runs(read_input(spark, data_dir, "hotel_docs"))


def last_good_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill scores from an earlier run for hotels whose latest review fetch failed.

    All seven scores come from ``source_doc_id``, the URL's latest doc with any score from 0 to 10.
    ``repaired`` is true if that doc is older than the hotel's latest doc.
    """
    return history.last_good_scores(read_input(spark, data_dir, "hotel_docs"))


def store_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures, missing values, duplicates and invalid values per run and country.

    Placeholders count as failed pages and are excluded from the missing-value counts. Any other
    doc may count toward several metrics.
    """
    return history.quality_report(read_input(spark, data_dir, "hotel_docs"))
