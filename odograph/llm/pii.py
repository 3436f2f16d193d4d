"""Detection and redaction of personally identifiable information (PII) and the terms that disclose it.

Email addresses, IP addresses, card numbers and phone numbers are detected by regex. These are the *protected
entities*. Masking them is not enough when another term co-occurs with an entity throughout the corpus, such as a
surname with its owner's address. Following Sánchez and Batet's C-sanitisation (2016), a term t discloses the fraction

    PMI(c; t) / IC(c) = log(p(c, t) / (p(c) p(t))) / -log p(c)

of the information in an entity c. Probabilities are relative document frequencies, and a document counts towards
p(c, t) if the term occurs near the entity. The score is 1 for a term that never occurs without the entity.
Terms above one threshold are generalised and those above a second are removed. This applies in documents where
they occur near the entity, or across the whole corpus if the association has enough support.

The module uses only built-in Spark SQL functions. Offsets are zero-based code points with an exclusive end. Null
text is treated as empty. Every row counts as a document, including duplicates and rows with a null id.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_prepend,
    broadcast,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_distinct,
    decode,
    encode,
    explode,
    explode_outer,
    expr,
    forall,
    greatest,
    isnotnull,
    length,
    lit,
    log,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zip_with,
)

from odograph.llm.columns import (
    document_key,
    let,
    prefix_scan,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
    join_document_results,
)
from odograph.workspace import stored

TERM = r"[\p{L}\p{M}\p{N}]+"
# Tables of terms or matches are broadcast up to this size; larger ones use a shuffle join.
BROADCAST_BYTES = 16 << 20

_SPANS = "array<struct<start: int, end: int, kind: string, value: string>>"


@dataclass(frozen=True)
class EntityType:
    """A type of PII entity. ``clue`` is a regex that prefilters texts, and ``identity`` normalises a match."""

    name: str
    pattern: str
    clue: str
    identity: Callable[[Column], Column]
    is_valid: Callable[[Column], Column]


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]+", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card_number(digits: Column) -> Column:
    # Luhn checksum: from the right, every second digit is doubled and replaced by its digit sum.
    doubled = transform(
        split(reverse(digits), ""), lambda digit, i: digit.cast("int") * (1 + i % 2)
    )
    checksum = aggregate(
        doubled, lit(0), lambda acc, x: acc + when(x > 9, x - 9).otherwise(x)
    )
    return when(length(digits).between(16, 19), checksum % 10 == 0).otherwise(False)


# Possessive quantifiers prevent backtracking, and lookbehinds prevent retries inside a failed run. Matches are
# unaffected, but the search stays linear and avoids stack overflows on very long runs of letters or digits.
KINDS = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lower,
        isnotnull,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]",
        lambda match: match,
        _is_valid_ipv4,
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        "[0-9]",
        _extract_digits,
        _is_valid_card_number,
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        r"\+",
        _extract_digits,
        lambda digits: length(digits).between(8, 15),
    ),
)


def entity_spans(text: Column) -> Column:
    """Return the entities in a text as ``(start, end, kind, value)`` spans, ordered by kind and then by start.

    Matches of the same kind are leftmost and non-overlapping. Matches that fail validation are dropped, not retried.
    """

    def find_entities(kind: EntityType) -> Column:
        valid_spans = F.filter(
            _find_match_spans(text, kind.pattern, kind.name, kind.identity),
            lambda span: kind.is_valid(span.value),
        )
        return _spans_or_empty(text.rlike(kind.clue), valid_spans)

    return _spans_or_empty(text.rlike("[0-9@]"), concat(*map(find_entities, KINDS)))


def find_disclosive_terms(
    docs: DataFrame,
    min_disclosure: float = 0.9,
    context_terms: int = 10,
    min_contexts: int = 3,
) -> DataFrame:
    """Find each lower-case ``term`` with a ``disclosure`` of at least ``min_disclosure`` for some entity.

    A term co-occurs with an entity if it is within ``context_terms`` terms on either side. The result has one row
    per term and ``document`` key in which they co-occur, or one row with a null key if the term applies globally.
    That requires co-occurrence in ``min_contexts`` documents with distinct contexts, and the entity's contexts must
    together contain twice as many distinct terms as the longest one has terms. This prevents near-duplicates of a
    single passage from counting as independent evidence.

    An entity that appears in every document carries no information, so no term discloses it.
    """
    doc_mentions = docs.select(
        document_key().alias("document"),
        _extract_mentions(text_or_empty(), context_terms).alias("mentions"),
    )
    exploded = doc_mentions.select("document", posexplode_outer("mentions")).dropna(
        subset="pos"
    )
    mentions = stored(
        exploded.groupBy("document", "pos", "col.entity", "col.context").agg(
            count("*").alias("rows")
        )
    )
    entity_docs = mentions.groupBy("entity", "document", "rows").agg(
        F.max(size("context")).alias("width")
    )
    entity_stats = entity_docs.groupBy("entity").agg(
        F.sum("rows").alias("with_entity"), F.max("width").alias("width")
    )

    pair_keys = ["entity", "term"]
    cooccurrences = mentions.withColumn("wording", xxhash64("context")).withColumn(
        "term", explode("context")
    )
    cooccurrences = stored(
        cooccurrences.groupBy(*pair_keys, "document", "rows").agg(
            F.min("wording").alias("wording")
        )
    )
    pair_aggs = F.sum("rows").alias("together"), count_distinct("wording").alias(
        "contexts"
    )
    pair_stats = stored(cooccurrences.groupBy(*pair_keys).agg(*pair_aggs))
    entity_stats = stored(
        entity_stats.join(
            pair_stats.groupBy("entity").agg(count("*").alias("variety")), "entity"
        )
    )
    doc_freqs = stored(
        _build_postings(docs).groupBy("term").agg(count("*").alias("with_term"))
    )

    information_content = log(docs.count() / col("with_entity"))
    disclosure = 1 + try_divide(
        log(col("together") / col("with_term")), information_content
    )
    has_support = expr(f"contexts >= {min_contexts:d} AND variety >= 2 * width")
    candidates = (
        pair_stats.join(entity_stats, "entity")
        .join(doc_freqs, "term")
        .where(disclosure >= min_disclosure)
    )
    scores = stored(
        candidates.select(
            *pair_keys, disclosure.alias("disclosure"), has_support.alias("attested")
        )
    )
    scope = when(~col("attested"), col("document")).alias("document")
    return (
        cooccurrences.join(scores, pair_keys)
        .groupBy("term", scope)
        .agg(F.max("disclosure").alias("disclosure"))
    )


def sanitise(docs: DataFrame, terms: DataFrame, remove_from: float = 0.99) -> DataFrame:
    """Add ``spans``, the locations of entities and ``terms`` in ``text``, and ``sanitised``, the redacted text.

    A span is ``(start, end, kind, replacement)``. Entities come first, ordered as in ``entity_spans``, and become
    ``[EMAIL]``, ``[IP]``, ``[CARD]`` or ``[PHONE]``. Spans of kind ``term`` follow. A term with a disclosure of at
    least ``remove_from`` becomes ``[REMOVED]``; other terms are generalised to ``[NUMBER]``, ``[CODE]``, ``[NAME]``
    or ``[WORD]``. Overlapping spans are all redacted with a single replacement, chosen by earliest start, then
    longest span, then list order.

    Text without spans is unchanged, and null stays null. All rows are preserved, including duplicates, and empty
    input stays empty. Existing ``spans`` and ``sanitised`` columns are replaced.
    """
    verdicts = stored(
        terms.select(
            "document", "term", (col("disclosure") >= remove_from).alias("remove")
        )
    )
    global_matches = _build_postings(docs).join(
        _materialise_with_join_hint(
            verdicts.where("document IS NULL").drop("document")
        ),
        "term",
    )
    matches = global_matches.unionByName(verdicts.where("document IS NOT NULL"))
    doc_verdicts = matches.groupBy("document").agg(
        collect_set(struct("term", "remove")).alias("found")
    )

    terms_col = unique_column_name(docs, "terms")
    term_spans = when(
        isnotnull(terms_col), _term_spans(text_or_empty(), col(terms_col))
    ).otherwise(array())
    all_spans = concat(
        transform(entity_spans(text_or_empty()), _mask_entity), term_spans
    )
    result = let(
        all_spans,
        lambda spans: struct(
            spans.alias("spans"), _replace_spans(col("text"), spans).alias("sanitised")
        ),
    )
    return with_struct_fields(
        join_document_results(
            docs, _materialise_with_join_hint(doc_verdicts), terms_col
        ),
        result,
    ).drop(terms_col)


def _materialise_with_join_hint(rows: DataFrame) -> DataFrame:
    """Materialise a DataFrame and estimate its size. Broadcast it if small, to avoid shuffling the corpus."""
    rows = stored(rows)
    size_bytes = (
        rows.agg(F.sum(octet_length(to_json(struct("*"))) + 32)).first()[0] or 0
    )
    return (
        rows.limit(0)
        if not size_bytes
        else broadcast(rows) if size_bytes <= BROADCAST_BYTES else rows
    )


def _build_postings(docs: DataFrame) -> DataFrame:
    """Return one ``(document, term)`` row for each distinct lower-case term in each input row."""
    raw_terms = array_distinct(regexp_extract_all(text_or_empty(), lit(TERM), 0))
    terms = array_distinct(transform(raw_terms, lambda term: lower(term)))
    doc_terms = docs.select(document_key().alias("document"), terms.alias("terms"))
    return doc_terms.select("document", explode_outer("terms").alias("term"))


def _spans_or_empty(condition: Column, spans: Column) -> Column:
    return when(condition, spans).otherwise(array().cast(_SPANS))


def _find_match_spans(
    text: Column, pattern: str, kind: str, value: Callable[[Column], Column]
) -> Column:
    """Return a span for each regex match, deriving offsets from the cumulative lengths of matches and gaps."""

    def build_spans(parts: Column) -> Column:
        matches, gaps = parts["matches"], parts["gaps"]
        strides = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return zip_with(
            matches,
            let(
                strides,
                lambda lengths: prefix_scan(lengths, lambda acc, stride: acc + stride),
            ),
            lambda match, end: struct(
                (end - length(match)).alias("start"),
                end.alias("end"),
                lit(kind).alias("kind"),
                value(match).alias("value"),
            ),
        )

    matches = regexp_extract_all(text, lit(pattern), 0)
    return let(
        struct(matches.alias("matches"), split(text, pattern).alias("gaps")),
        build_spans,
    )


def _extract_mentions(text: Column, context_terms: int) -> Column:
    """Return each ``entity`` in a text with its surrounding ``context`` terms, excluding terms inside entities."""

    def attach_contexts(spans: Column) -> Column:
        def build_mention(span: Column, i: Column) -> Column:
            start = greatest(i - context_terms, lit(0))
            context = F.filter(
                F.slice(spans, start + 1, i - start + context_terms + 1),
                lambda s: s.kind == "term",
            )
            entity = concat_ws(":", span.kind, span.value)
            return when(
                span.kind != "term",
                struct(entity.alias("entity"), context.value.alias("context")),
            )

        return array_compact(transform(spans, build_mention))

    def find_mentions(entities: Column) -> Column:
        non_overlapping = _drop_overlapping_spans(
            concat(entities, _find_match_spans(text, TERM, "term", lower))
        )
        return when(size(entities) > 0, let(non_overlapping["span"], attach_contexts))

    return let(entity_spans(text), find_mentions)


def _drop_overlapping_spans(spans: Column) -> Column:
    """Return, in text order, each ``span`` that overlaps no earlier span, with ``resume``, the maximum earlier end."""
    keyed_spans = transform(
        spans, lambda span, i: struct(span.start, -span.end, i, span.alias("span"))
    )

    def drop_overlaps(sorted_spans: Column) -> Column:
        prev_ends = F.slice(
            array_prepend(prefix_scan(sorted_spans["end"], greatest), 0),
            1,
            size(sorted_spans),
        )
        entries = zip_with(
            sorted_spans,
            prev_ends,
            lambda span, end: struct(span.alias("span"), end.alias("resume")),
        )
        return F.filter(entries, lambda entry: entry.span.start >= entry.resume)

    return let(sort_array(keyed_spans)["span"], drop_overlaps)


def _mask_entity(entity: Column) -> Column:
    return entity.dropFields("value").withField(
        "replacement", concat(lit("["), upper(entity.kind), lit("]"))
    )


def _term_spans(text: Column, verdicts: Column) -> Column:
    """Return spans for terms that have a verdict. Verdicts sort before their occurrences and are forward-filled."""
    occurrences = transform(
        _find_match_spans(text, TERM, "term", lambda match: match),
        lambda span: _term_entry(lower(span.value), span, lit(None)),
    )
    verdict_entries = transform(
        verdicts, lambda verdict: _term_entry(verdict.term, lit(None), verdict)
    )

    def add_replacement(entry: Column, verdict: Column) -> Column:
        replacement = when(verdict["remove"], "[REMOVED]").otherwise(
            _generalise_term(entry.span.value)
        )
        return when(
            entry.term == verdict.term,
            entry.span.dropFields("value").withField("replacement", replacement),
        )

    def apply_verdicts(entries: Column) -> Column:
        return sort_array(
            array_compact(
                zip_with(
                    entries, prefix_scan(entries.verdict, greatest), add_replacement
                )
            )
        )

    return let(sort_array(concat(occurrences, verdict_entries)), apply_verdicts)


def _term_entry(term: Column, span: Column, verdict: Column) -> Column:
    return struct(term.alias("term"), span.alias("span"), verdict.alias("verdict"))


def _generalise_term(term: Column) -> Column:
    return (
        when(term.rlike(r"^\p{N}+$"), "[NUMBER]")
        .when(term.rlike(r"\p{N}"), "[CODE]")
        .when(term.rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace spans in a text. Slicing uses UTF-32 for constant-time indexing; UTF-8 would rescan from the start."""

    def rebuild_text(utf32: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte-order mark, so prepend one to preserve any in the text itself.
            with_bom = concat(
                lit(BOM_UTF32_BE), substring(utf32, 4 * start + 1, 4 * (end - start))
            )
            return decode(with_bom, "UTF-32")

        parts = transform(
            _drop_overlapping_spans(spans),
            lambda entry: concat(
                slice_text(entry.resume, entry.span.start), entry.span.replacement
            ),
        )
        return concat(
            array_join(parts, ""), slice_text(array_max(spans["end"]), length(text))
        )

    return when(size(spans) > 0, let(encode(text, "UTF-32"), rebuild_text)).otherwise(
        text
    )
