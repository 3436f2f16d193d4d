import duckdb

from odograph.llm import queries, queries_sql
from odograph.llm.line_dedup import LineIndex, drop_common_lines, line_hashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    with_conflicting_columns,
)


def test_sample_corpus_matches_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
    rows = [
        tuple(row)
        for row in collect_sorted_by_doc_id(queries.common_lines(spark, corpus_dir))
    ]
    assert rows == sorted(connection.sql(queries_sql.COMMON_LINES_SQL).fetchall())
    assert any(n_dropped for _, _, n_dropped, _ in rows)


def test_line_normalisation_thresholds_and_edge_case_rows(spark):
    long_text = "\n".join(f"line {i}" for i in range(30_000))
    cases = [
        (1, "Menu\n\ntwice\nÉ\nown", "\ntwice\nÉ\nown"),
        (2, " \tMENU\r\n \nTwice\né\nmenu", " \nTwice\né"),
        (None, "\nmenu\né\nÜber Uns", "\né"),
        (3, "\xa0menu\nÜBER UNS", "\xa0menu"),
        (4, "Über uns", ""),
        *[(5, "again\nagain\nagain", "again\nagain\nagain")] * 3,
        (6, f"menu\n{long_text}", long_text),
        *((10 + i, text, text or "") for i, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    ids, texts, _ = map(list, zip(*cases, strict=True))
    rows = drop_common_lines(
        with_conflicting_columns(documents(spark, texts, ids)), min_documents=3
    ).collect()
    assert sorted(((row.doc_id, row.text) for row in rows), key=repr) == sorted(
        ((doc_id, expected_text) for doc_id, _, expected_text in cases), key=repr
    )
    counts = {row.doc_id: (row.n_lines, row.n_dropped) for row in rows}
    assert [counts[doc_id] for doc_id in (2, 4, 6, 10)] == [
        (5, 2),
        (1, 1),
        (30_001, 1),
        (1, 0),
    ]
    assert {(row.kept, row.document, row.record) for row in rows} == {("mine",) * 3}


def test_index_compacts_batches_by_level_and_persists_across_restarts(spark, tmp_path):
    def open_index():
        return LineIndex(spark, str(tmp_path), min_documents=2, fan_out=2)

    def make_batch(batch_id):
        return documents(spark, [f"footer\nbody {batch_id}"], [batch_id])

    assert [
        open_index().admit(batch_id, make_batch(batch_id)).first().text
        for batch_id in (0, 1)
    ] == ["footer\nbody 0", "body 1"]
    for batch_id in (2, 2, 1):
        open_index().add(batch_id, line_hashes(make_batch(batch_id)))
    assert [(run.first, run.last, run.level) for run in open_index().runs()] == [
        (0, 1, 1),
        (2, 2, 0),
    ]
    # The footer is already indexed as a common line, so the new run contains only the body.
    assert spark.read.parquet(str(tmp_path / open_index().runs()[-1].name)).count() == 1

    open_index().add(
        3, line_hashes(documents(spark, ["\n".join(map(str, range(100)))], [3]))
    )
    (run,) = open_index().runs()
    assert (run.first, run.last, run.level) == (0, 3, 2)
    for part_file in (tmp_path / run.name).glob("*.parquet"):
        hashes = duckdb.read_parquet(str(part_file)).fetchall()
        assert hashes == sorted(hashes)
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_empty_input(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
