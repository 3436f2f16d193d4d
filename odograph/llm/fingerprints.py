"""Merkle trees over the paragraphs and sections of a text.

A paragraph is a line including its newline. Sections use content-defined chunking: a section ends after
a blank line, and after about one in eight paragraphs, selected by the paragraph's digest. Texts without
blank lines are therefore split too, and inserting a paragraph does not shift other boundaries. Texts are
equal if and only if their root hashes match. Otherwise, only differing sections are expanded to find the edits.
"""

import hashlib
from collections import Counter
from typing import TypedDict

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col
from pyspark.sql.pandas.types import from_arrow_type

from odograph.llm.columns import with_struct_fields
from odograph.llm.tasks import apply_in_chunks, valid

PARAGRAPHS_PER_SECTION = 8

_SPAN = [("start", pa.int64()), ("end", pa.int64())]
_PARAGRAPH = pa.struct([("digest", pa.binary()), *_SPAN])
_SECTION = pa.struct([*_PARAGRAPH, ("paragraphs", pa.list_(_PARAGRAPH))])
_TREE = pa.struct([("fingerprint", pa.string()), ("sections", pa.list_(_SECTION))])
_SPANS = pa.list_(pa.struct(_SPAN))
_VERSION = pa.struct(
    [
        ("fingerprint", pa.string()),
        ("likeness", pa.float64()),
        ("removed", _SPANS),
        ("added", _SPANS),
    ]
)
_COMPARISON = pa.struct(
    [("fingerprint", pa.string()), ("versions", pa.list_(_VERSION))]
)


class _Node(TypedDict, total=False):
    digest: bytes
    start: int
    end: int
    paragraphs: list["_Node"]


def with_merkle_tree(docs: DataFrame) -> DataFrame:
    """Add the Merkle tree of ``text``: the hex root hash as ``fingerprint``, and ``sections`` with ``paragraphs``.

    Every node has a ``digest`` and spans the code points from ``start`` to ``end`` (exclusive). Null text is
    treated as empty, giving a root and no sections. Rows are processed independently, so duplicates are
    preserved and empty input gives empty output. Existing columns with the output names are overwritten.
    """
    return with_struct_fields(
        docs, _apply_arrow_udf(docs, _build_merkle_trees, valid(col("text")), _TREE)
    )


def compare_versions(docs: DataFrame, *version_cols: str) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and a ``versions`` array with its diff against each of ``version_cols``.

    Each entry holds the version's ``fingerprint``, the spans ``removed`` from the text, the spans ``added``
    in the version, and a similarity score, ``likeness``: the fraction of both texts' code points in matching
    subtrees. Identical texts score 1, even if empty. Moved paragraphs still match, and a repeated paragraph matches
    as many times as it occurs in both texts, earliest first. Edge cases are handled as in ``with_merkle_tree``.
    """
    texts = array(*(valid(col(name)) for name in ("text", *version_cols)))
    return with_struct_fields(
        docs, _apply_arrow_udf(docs, _compare_batch, texts, _COMPARISON)
    )


def _apply_arrow_udf(
    docs: DataFrame, func, values: Column, return_type: pa.DataType
) -> Column:
    return apply_in_chunks(
        docs.sparkSession, func, values, from_arrow_type(return_type).simpleString()
    )


def _build_merkle_trees(texts: pa.Array) -> pa.Array:
    return pa.array([_build_merkle_tree(text) for text in texts.to_pylist()], _TREE)


def _compare_batch(rows: pa.Array) -> pa.Array:
    results = []
    for texts in rows.to_pylist():
        (root, sections), *versions = map(_build_merkle_tree, texts)
        results.append(
            (
                root,
                [
                    (other_root, *_diff_trees(sections, other))
                    for other_root, other in versions
                ],
            )
        )
    return pa.array(results, _COMPARISON)


def _digest(level_prefix: bytes, content: bytes) -> bytes:
    """Hash with a per-level prefix for domain separation, so a paragraph cannot collide with a section."""
    return hashlib.sha256(level_prefix + content).digest()


def _build_merkle_tree(text: str) -> tuple[str, list[_Node]]:
    *lines, last_line = text.split("\n")
    sections, paragraphs, end = [], [], 0
    for paragraph in filter(None, [*(line + "\n" for line in lines), last_line]):
        digest = _digest(b"P", paragraph.encode())
        start, end = end, end + len(paragraph)
        paragraphs.append(_Node(digest=digest, start=start, end=end))
        if (
            paragraph.isspace()
            or digest[0] % PARAGRAPHS_PER_SECTION == 0
            or end == len(text)
        ):
            digest = _digest(b"S", b"".join(node["digest"] for node in paragraphs))
            sections.append(
                _Node(
                    digest=digest,
                    start=paragraphs[0]["start"],
                    end=end,
                    paragraphs=paragraphs,
                )
            )
            paragraphs = []
    return _digest(b"R", b"".join(node["digest"] for node in sections)).hex(), sections


def _diff_trees(old: list[_Node], new: list[_Node]) -> tuple[float, list, list]:
    """Return the similarity of two trees, the spans removed from ``old`` and the spans added in ``new``."""
    old_leaves = [
        node
        for section in _find_unmatched_nodes(old, new)
        for node in section["paragraphs"]
    ]
    new_leaves = [
        node
        for section in _find_unmatched_nodes(new, old)
        for node in section["paragraphs"]
    ]
    removed = _merge_spans(_find_unmatched_nodes(old_leaves, new_leaves))
    added = _merge_spans(_find_unmatched_nodes(new_leaves, old_leaves))
    total_length = sum(section["end"] - section["start"] for section in old + new)
    return (
        1 - sum(end - start for start, end in removed + added) / max(total_length, 1),
        removed,
        added,
    )


def _find_unmatched_nodes(nodes: list[_Node], other_nodes: list[_Node]) -> list[_Node]:
    remaining_counts = Counter(node["digest"] for node in other_nodes)
    unmatched = []
    for node in nodes:
        remaining_counts[node["digest"]] -= 1
        if remaining_counts[node["digest"]] < 0:
            unmatched.append(node)
    return unmatched


def _merge_spans(nodes: list[_Node]) -> list[tuple[int, int]]:
    """Return the spans covered by the nodes, merging adjacent spans."""
    spans: list[tuple[int, int]] = []
    for node in nodes:
        start = (
            spans.pop()[0] if spans and spans[-1][1] == node["start"] else node["start"]
        )
        spans.append((start, node["end"]))
    return spans
