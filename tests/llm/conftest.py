import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def documents(corpus_dir) -> list[dict]:
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()


@pytest.fixture
def tiny_batches(settings, as_if_large):
    """Force groups to span Arrow batches and partitions, as they do in a large corpus."""
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "23"})
