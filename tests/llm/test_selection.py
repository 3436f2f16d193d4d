from collections import Counter

import pytest

from odograph.llm import selection
from odograph.llm.selection import with_ids, without_ids
from tests.llm.corpora import documents

DOC_IDS = [None, 1, 1, 2, 3]


def count_doc_ids(df) -> Counter:
    return Counter(row.doc_id for row in df.collect())


@pytest.fixture
def docs(spark):
    return documents(spark, ["a", "b", "b", None, ""], DOC_IDS)


@pytest.mark.parametrize(
    ("limit", "join"), [(4, "BroadcastHashJoin"), (3, "ShuffledHashJoin")]
)
def test_broadcast_threshold_changes_join_strategy_but_not_results(
    spark, docs, monkeypatch, capsys, limit, join
):
    monkeypatch.setattr(selection, "BROADCAST_IDS", limit)
    ids_df = spark.createDataFrame([(1,), (1,), (None,), (9,)], "doc_id long")
    for filter_fn, expected in ((with_ids, [1, 1]), (without_ids, [None, 2, 3])):
        filtered_df = filter_fn(docs, ids_df)
        filtered_df.explain()
        assert join in capsys.readouterr().out
        assert count_doc_ids(filtered_df) == Counter(expected)


def test_empty_id_list(spark, docs):
    ids_df = spark.createDataFrame([], "doc_id long")
    assert count_doc_ids(with_ids(docs, ids_df)) == Counter()
    assert count_doc_ids(without_ids(docs, ids_df)) == Counter(DOC_IDS)
