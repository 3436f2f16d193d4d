"""Rule-based quality filtering with cutoffs calibrated to control the false rejection rate.

Each rule has a default threshold. A document's *severity* is the maximum ratio of a metric to its threshold,
so a severity cutoff scales all thresholds together. For every stratum, each cutoff in a fixed grid is tested
on labelled documents against the null hypothesis that it rejects too many good ones. The test is an exact
binomial test, which is equivalent to bounding the rate with a Clopper-Pearson interval.

The multiple testing correction follows "Learn then Test" (Angelopoulos et al., 2021). A Bonferroni correction
splits the significance level across strata. Within a stratum, fixed-sequence testing runs from lenient to
strict and stops at the first failure, which needs no further correction. The guarantee holds simultaneously
for all cutoffs that pass, so the same labels can be used to select among them.

This module uses only built-in Spark SQL functions.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    arrays_zip,
    btrim,
    ceil,
    col,
    count,
    desc,
    exp,
    explode,
    expr,
    factorial,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    min_by,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from odograph.llm.columns import (
    WHITE_SPACE,
    let,
    unique_column_name,
    text_or_empty,
    with_struct_fields,
)
from odograph.workspace import stored

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Rule name -> (metric as a SQL expression over the columns added by ``measure``, default upper threshold).
RULES = {
    "symbols": ("n_symbols / n_words", 0.1),
    "repeated_lines": ("n_dup_lines / n_lines", 0.3),
    "capitals": ("n_capitals / word_chars", 0.3),
    "digits": ("n_digits / word_chars", 0.2),
    "long_words": ("word_chars / n_words", 10.0),
    "short_words": ("n_words / word_chars", 1 / 3),
}

# Candidate cutoffs are 2^(step / 8) times the default thresholds, from 0.25x to 64x.
_STEPS_PER_DOUBLING = 8
_FIRST_STEP, _LAST_STEP = -16, 48


def measure(docs: DataFrame) -> DataFrame:
    """Add count metrics for the full ``text``, and a ``base_failed`` flag if it is too short or too repetitive.

    Words are split on ASCII whitespace. The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_capitals``,
    ``n_digits``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in five-word windows that occur more than once). Null or empty text gets all zeros
    and fails. Duplicate rows are preserved, empty input gives empty output, and existing columns with these names
    are overwritten.
    """
    text = text_or_empty()
    all_words = regexp_extract_all(text, lit(r"[^\x20\x09-\x0D]+"), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: btrim(line, lit(WHITE_SPACE)) != ""
    )
    # Strip the most common characters in one pass, so the three character class counts scan a much shorter string.
    special_chars = array_join(regexp_extract_all(text, lit(r"[^a-z .,]+"), 0), "")

    def build_metrics(words: Column, lines: Column, chars: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": _count_characters(chars, "#*$%&|<>"),
            "n_capitals": _count_characters(chars, r"\p{Lu}"),
            "n_digits": _count_characters(chars, "0-9"),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    metrics = let(
        all_words,
        lambda w: let(
            non_blank_lines,
            lambda n: let(special_chars, lambda c: build_metrics(w, n, c)),
        ),
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    return with_struct_fields(docs, metrics).withColumn("base_failed", base_failed)


def calibrate(
    metrics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    alpha: float = 0.05,
    rules: Mapping[str, tuple[str, float]] = RULES,
) -> DataFrame:
    """Select a severity ``cutoff`` for each ``stratum`` using ``labels(doc_id, quality)``, a random holdout set.

    With probability at least ``1 - alpha``, every stratum's cutoff rejects at most ``max_false_rejection`` of
    its good documents that pass the base rules. Among cutoffs with that guarantee, the one that misclassifies the
    fewest labelled documents is selected. Ties go to the cutoff closest to the default thresholds, then to the more
    lenient one. Each row also includes ``good``, ``good_rejected``, ``bad``, ``bad_rejected`` and ``p_value``.

    Strata with too few good examples for any guarantee are omitted. Null is treated as a separate stratum. Labels
    other than 0 and 1 are ignored. Duplicate ids count once, with their maximum severity, and as bad if their
    labels conflict.
    """
    valid_labels = labels.select("doc_id", "quality").where("quality IN (0, 1)")
    base_passed = metrics.where(~col("base_failed"))
    examples = (
        base_passed.select(
            "doc_id",
            col(stratum).alias("stratum"),
            _worst_rule(rules)["severity"].alias("severity"),
        )
        .join(valid_labels, "doc_id")
        .groupBy("doc_id", "stratum")
        .agg(
            (F.min("quality") == 1).alias("is_good"),
            _severity_step(F.max("severity")).alias("needs"),
        )
    )
    histogram = examples.groupBy("stratum", "is_good", "needs").agg(
        count("*").alias("examples")
    )
    grid = histogram.withColumn(
        "step", explode(sequence(lit(_FIRST_STEP), lit(_LAST_STEP)))
    )
    count_conditions = {
        "good": "is_good",
        "good_rejected": "is_good AND needs > step",
        "bad": "NOT is_good",
        "bad_rejected": "NOT is_good AND needs > step",
    }
    candidates = grid.groupBy("stratum", "step").agg(
        *(
            expr(f"sum(IF({condition}, examples, 0))").alias(name)
            for name, condition in count_conditions.items()
        )
    )
    p_value = binomial_cdf(col("good_rejected"), col("good"), max_false_rejection)
    candidates = stored(candidates.where("good > 0").withColumn("p_value", p_value))

    adjusted_alpha = alpha / max(candidates.select("stratum").distinct().count(), 1)
    window = Window.partitionBy("stratum").orderBy(desc("step"))
    eligible = candidates.withColumn("weakest", F.max("p_value").over(window)).where(
        col("weakest") <= adjusted_alpha
    )
    sort_key = expr("struct(good_rejected - bad_rejected, abs(step), -step)")
    stats = struct(
        F.pow(2.0, col("step") / _STEPS_PER_DOUBLING).alias("cutoff"),
        *count_conditions,
        "p_value",
    )
    best = eligible.groupBy("stratum").agg(min_by(stats, sort_key).alias("best"))
    return stored(best.select("stratum", "best.*"))


def apply_cutoffs(
    metrics: DataFrame,
    cutoffs: DataFrame,
    stratum: str = "lang",
    rules: Mapping[str, tuple[str, float]] = RULES,
) -> DataFrame:
    """Add ``severity``, the stratum's ``cutoff``, ``kept`` and ``rejected_by`` (a rule name, ``base`` or null).

    A severity equal to the cutoff passes. Only the base rules apply in strata without a cutoff. No rows are
    dropped, and existing columns with the output names are overwritten.
    """
    key = unique_column_name(metrics, "stratum")
    cutoff_col = unique_column_name(metrics, "limit")
    lookup = cutoffs.select(col("stratum").alias(key), col("cutoff").alias(cutoff_col))
    worst = _worst_rule(rules)
    reason = when(col("base_failed"), "base").when(
        worst["severity"] > col(cutoff_col), worst["rule"]
    )
    cols = {
        "severity": worst["severity"],
        "cutoff": col(cutoff_col),
        "kept": reason.isNull(),
        "rejected_by": reason,
    }
    return (
        metrics.join(lookup, col(stratum).eqNullSafe(col(key)), "left")
        .withColumns(cols)
        .drop(key, cutoff_col)
    )


def binomial_cdf(successes: Column, trials: Column, probability: float) -> Column:
    """Compute ``P(X <= successes)`` by summing the binomial probability mass function.

    Terms further than 40 standard deviations plus 200 from the mean are zero in double precision and are
    skipped, so a billion trials need no more than a million terms.
    """
    mean = trials * probability
    margin = 40 * sqrt(mean) + 200
    upper = least(successes, ceil(mean + margin))
    lower = least(upper, greatest(lit(0), floor(mean - margin)))

    def pmf(k: Column) -> Column:
        log_coefficient = (
            _log_factorial(trials) - _log_factorial(k) - _log_factorial(trials - k)
        )
        return exp(
            log_coefficient
            + k * math.log(probability)
            + (trials - k) * math.log1p(-probability)
        )

    return aggregate(sequence(lower, upper), lit(0.0), lambda acc, k: acc + pmf(k))


def _log_factorial(number: Column) -> Column:
    """Compute log(n!). Above 20, the limit of ``factorial``, Stirling's series is accurate to double precision."""
    n = number.cast("double")
    series = 1 / (12 * n) - 1 / (360 * n**3) + 1 / (1260 * n**5) - 1 / (1680 * n**7)
    stirling = (n + 0.5) * log(n) - n + math.log(2 * math.pi) / 2 + series
    return when(n <= 20, log(factorial(number.cast("int")))).otherwise(stirling)


def _worst_rule(rules: Mapping[str, tuple[str, float]]) -> Column:
    """Return a struct of the maximum ``severity`` and its ``rule`` name, or null if the text has no words."""
    severities = [
        struct(
            (expr(metric_sql) / threshold).cast("double").alias("severity"),
            lit(name).alias("rule"),
        )
        for name, (metric_sql, threshold) in rules.items()
    ]
    return when(col("n_words") > 0, array_max(array(*severities)))


def _severity_step(severity: Column) -> Column:
    """Return the strictest grid step that accepts ``severity``, or ``_LAST_STEP + 1`` if none does."""
    steps = sequence(lit(_FIRST_STEP), lit(_LAST_STEP))
    return _FIRST_STEP + size(
        F.filter(steps, lambda step: severity > F.pow(2.0, step / _STEPS_PER_DOUBLING))
    )


def _count_characters(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated windows.

    Windows are compared by 64-bit hash within each text. Only the few texts with a duplicate need the sort.
    """
    n_windows = size(words) - WINDOW_WORDS + 1
    windows = arrays_zip(
        *(F.slice(words, start, n_windows) for start in range(1, WINDOW_WORDS + 1))
    )

    def count_words(hashes: Column) -> Column:
        in_order = sort_array(
            transform(
                hashes, lambda value, i: struct(value.alias("hash"), i.alias("at"))
            )
        )
        total = let(let(in_order, _repeated_window_starts), _count_covered_words)
        return when(size(array_distinct(hashes)) < n_windows, total).otherwise(0)

    return when(
        n_windows > 1,
        let(transform(windows, lambda window: xxhash64(window)), count_words),
    ).otherwise(0)


def _repeated_window_starts(in_order: Column) -> Column:
    """Return the sorted start positions of duplicate windows, given windows sorted by hash."""

    def is_duplicate(window: Column, i: Column) -> Column:
        return window["hash"].isin(
            get(in_order, i - 1)["hash"], get(in_order, i + 1)["hash"]
        )

    return sort_array(F.filter(in_order, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    increments = transform(
        starts, lambda start, i: least(start - get(starts, i - 1), lit(WINDOW_WORDS))
    )
    return aggregate(increments, lit(0), lambda acc, words: acc + words)
