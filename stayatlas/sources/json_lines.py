"""Export and read the document store as JSON Lines files, partitioned by run."""

from pyspark.sql import DataFrame, SparkSession

from stayatlas.operators.documents import document_fields
from stayatlas.schemas import FIELD_TYPES, LONG, build_schema
from stayatlas.sources import files

_SCHEMA = build_schema(doc_id=LONG, run_id=LONG, **FIELD_TYPES)


def export_documents(docs: DataFrame, export_dir: str) -> None:
    """Append docs not yet in ``export_dir``. Docs are immutable, so no updates are needed."""
    spark = docs.sparkSession
    if files.exists(spark, export_dir):
        docs = docs.join(
            read_documents(spark, export_dir).select("doc_id"), "doc_id", "left_anti"
        )
    documents = docs.select("doc_id", "run_id", *document_fields())
    documents.write.mode("append").partitionBy("run_id").json(export_dir, lineSep="\n")


def read_documents(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read exported docs, failing on malformed records."""
    return spark.read.json(export_dir, _SCHEMA, mode="FAILFAST", lineSep="\n").select(
        _SCHEMA.names
    )
