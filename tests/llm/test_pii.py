"""All addresses, numbers and names in these tests are synthetic."""

import hashlib
import math
import random
import re

import pytest

from odograph.llm import pii, queries
from odograph.llm.pii import find_disclosive_terms, sanitise
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_doc_id,
    generate_text,
    with_conflicting_columns,
)

CARD_NUMBER = "4111 1111-1111 1111"


def digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(card_digits: list[int]) -> bool:
    return (
        sum(card_digits[::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in card_digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 16 <= len(digits(match)) <= 19 and passes_luhn(digits(match)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 8 <= len(digits(match)) <= 15),
}


def brute_force(text: str | None) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def terms(spark, **disclosure_scores):
    rows = [(term, None, score) for term, score in disclosure_scores.items()]
    return spark.createDataFrame(
        rows, "term string, document struct<high: long, low: long>, disclosure double"
    )


def collect_global_matches(terms_df) -> dict:
    return dict(terms_df.where("document IS NULL").drop("document").collect())


@pytest.fixture
def gossip(spark):
    """Return a corpus in which one email address appears in six documents.

    One name occurs only with the address, one number mostly with it, and one word in nearly every document.
    """
    texts = [
        f"{generate_text(n, 4)} dear Quillon of 90210 at Q@Example.org {generate_text(-n, 4)}"
        for n in range(1, 6)
    ]
    texts += ["write to q@example.org", "the code 90210 alone"]
    # Co-occurrence in near-duplicate passages is not evidence of an association.
    texts += [
        f"dear Marlowe of {place} at 192.0.2.1"
        for place in ("home", "home", "dear", "reader")
    ] + ["Marlowe"]
    return documents(
        spark,
        texts + [f"dear reader of {generate_text(n)} at home" for n in range(188)],
    )


def test_entities_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"a.@-_ +(1é😀\n",
        "255",
        "256",
        "007",
        "1.2",
        "b@c.d",
        CARD_NUMBER,
        "0" * 16,
        "+1 (555) 010-0199",
        "1.1.1.1",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3_000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
        "9" * 400 + ".1.1.1",
    ]
    texts += ["+" + "1" * length for length in (7, 8, 15, 16)]
    rows = collect_sorted_by_doc_id(sanitise(documents(spark, texts), terms(spark)))
    assert [
        [(span.kind, span.start, span.end) for span in row.spans] for row in rows
    ] == list(map(brute_force, texts))
    for row in filter(lambda row: row.text, rows):
        redacted_offsets = {
            i for span in row.spans for i in range(span.start, span.end)
        }
        unredacted_text = "".join(
            char for i, char in enumerate(row.text) if i not in redacted_offsets
        )
        assert re.sub(r"\[[A-Z]+]", "", row.sanitised) == unredacted_text


def test_sample_corpus_matches_reference_regexes(spark, corpus_dir, corpus):
    for row, document in zip(
        collect_sorted_by_doc_id(queries.personal_data(spark, corpus_dir)),
        corpus,
        strict=True,
    ):
        spans = brute_force(document["text"])
        serialised_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert row.spans.startswith(serialised_spans) and (spans or not row.spans)


def test_handles_long_character_runs_and_many_entities(spark):
    many_emails = " ".join(f"é{i} user{i}@example.org" for i in range(20_000))
    docs = documents(
        spark,
        [
            "a" * 300_000 + " @",
            "1" * 300_000 + ".1",
            "1 " * 150_000,
            "a@b" + ".c" * 99_999,
            many_emails,
        ],
    )
    rows = collect_sorted_by_doc_id(sanitise(docs, find_disclosive_terms(docs)))
    assert [len(row.spans) for row in rows] == [0, 0, 0, 1, 40_000]
    assert rows[4].sanitised == " ".join(["[REMOVED] [EMAIL]"] * 20_000)


def test_disclosure_is_pmi_normalised_by_entity_information_content(gossip):
    def normalised_pmi(joint_count, term_count):
        return math.log(joint_count * 200 / (6 * term_count)) / math.log(200 / 6)

    assert collect_global_matches(find_disclosive_terms(gossip)) == pytest.approx(
        {"quillon": 1, "90210": normalised_pmi(5, 6)}
    )
    assert collect_global_matches(find_disclosive_terms(gossip, min_disclosure=-1))[
        "dear"
    ] == pytest.approx(normalised_pmi(5, 197))


@pytest.mark.parametrize("broadcast_bytes", [0, pii.BROADCAST_BYTES])
def test_disclosive_terms_are_redacted_or_generalised_in_all_documents(
    gossip, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(pii, "BROADCAST_BYTES", broadcast_bytes)
    rows = collect_sorted_by_doc_id(sanitise(gossip, find_disclosive_terms(gossip)))
    assert " dear [REMOVED] of [NUMBER] at [EMAIL] " in rows[0].sanitised
    assert [span.kind for span in rows[0].spans][:3] == ["email", "term", "term"]
    assert [row.sanitised for row in rows[6:8]] == [
        "the code [NUMBER] alone",
        "dear [NAME] of home at [IP]",
    ]
    assert all(row.sanitised == row.text for row in rows[11:])


def test_overlapping_spans_and_edge_case_rows(spark):
    cases = [
        (
            1,
            "\ufeff😀 Ann, ann B52 ann@1.2.3.4\ufeff!",
            "\ufeff😀 [NAME], [WORD] [CODE] [EMAIL]\ufeff!",
        ),
        *[(2, "Annie Ann", "Annie [NAME]")] * 2,
        (3, None, None),
        (4, "", ""),
        (None, f"Ann {CARD_NUMBER}", "[NAME] [CARD]"),
    ]
    ids, texts, expected = map(list, zip(*cases, strict=True))
    docs = with_conflicting_columns(documents(spark, texts, ids))
    rows = collect_sorted_by_doc_id(
        sanitise(
            docs,
            terms(spark, ann=0.9).union(find_disclosive_terms(docs)),
            remove_from=2,
        )
    )
    assert [row.sanitised for row in rows] == expected
    assert {(row.terms, row.document, row.term) for row in rows} == {("mine",) * 3}


def test_entity_in_every_document_and_empty_input(spark):
    assert (
        find_disclosive_terms(
            documents(
                spark, [f"{generate_text(n, 3)} mail a@example.org" for n in range(5)]
            )
        ).collect()
        == []
    )
    empty_df = documents(spark, [])
    assert sanitise(empty_df, find_disclosive_terms(empty_df)).collect() == []
