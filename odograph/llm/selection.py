"""Filter documents by id, avoiding a shuffle of the document text where possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

# Maximum number of ids to broadcast (16 MB). Larger id sets use a shuffle hash join.
BROADCAST_IDS = 2_000_000


def with_ids(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return rows whose integer ``doc_id`` is in the materialised table ``listed``.

    Duplicate rows are preserved, and rows with a null id are dropped.
    """
    return docs.join(_ids_with_join_hint(listed), "doc_id", "left_semi")


def without_ids(docs: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the rows that ``with_ids`` excludes, including those with a null id."""
    return docs.join(_ids_with_join_hint(listed), "doc_id", "left_anti")


def _ids_with_join_hint(listed: DataFrame) -> DataFrame:
    ids = listed.select(col("doc_id").cast("long"))
    if not (count := ids.count()):
        return ids.limit(0)
    return ids.hint("broadcast" if count <= BROADCAST_IDS else "shuffle_hash")
