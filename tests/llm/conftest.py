import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def corpus(corpus_dir: str) -> list[dict]:
    """Return the sample documents, left-joined to their ``quality`` labels and sorted by ``doc_id``."""
    labels = pq.read_table(f"{corpus_dir}/labels.parquet")
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .join(labels, "doc_id")
        .sort_by("doc_id")
        .to_pylist()
    )
