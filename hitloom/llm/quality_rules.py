"""Quality rules with adaptive thresholds per language and source.

Text metrics are computed in one pass. Mergeable quantile sketches (Greenwald and Khanna, 2001, as in Spark's
``percentile_approx``) then estimate each group's quartiles, and a document fails a rule if it lies outside
Tukey's fences. Unlike a percentile threshold, this rejects nothing in a group without outliers.
Only DataFrame functions are used, and no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.llm.arrays import indices, let
from hitloom.llm.corpus import WORD_PATTERN, text_hash, select_texts, words
from hitloom.operators.joins import lookup_join, salted_lookup_join
from hitloom.workspace import materialize

_GROUP_COLUMNS = ("lang", "source")
_SKETCH_ACCURACY = 1000


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on a ratio of two metrics. High outliers fail, as do low ones if ``two_sided``.

    ``least_spread`` is a floor on the interquartile range, so a small nonzero value is not an outlier
    when the ratio is zero for most documents.
    """

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    def value(self) -> Column:
        """Return ``part / whole``, or null if the denominator is zero."""
        return F.try_divide(self.part, self.whole)


RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    QualityRule("symbols", "n_symbols", "n_words", 0.03),
    QualityRule("capitals", "n_capitals", "word_chars", 0.06),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", 0.1),
    QualityRule("repeated_words", "n_repeat_words", "n_words", 0.1),
)


def apply_quality_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    iqr_multiplier: float = 3.0,
    min_group_size: int = 50,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Return each row's ``compute_text_metrics`` columns plus ``base_failed``, ``failed_rules`` and ``kept``.

    A document fails the base check if it has fewer than ``min_words`` words or over ``max_repeat_percent``
    percent of them are repeated; null and empty texts fail. The remaining documents set the thresholds at
    ``iqr_multiplier`` interquartile ranges beyond the quartiles of their ``lang`` and ``source``. A group smaller
    than ``min_group_size`` falls back to its language's thresholds, or the corpus's if the language is also too small.

    A value equal to a threshold passes. A null language or source is a regular group key. Duplicate rows
    are each counted and get the same result. Other columns are ignored, and empty input returns no rows.
    """
    n_words = F.col("n_words")
    base_failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    metrics = materialize(compute_text_metrics(documents), "measures").withColumn(
        "base_failed", base_failed
    )
    quartiles = materialize(
        _compute_quartiles(metrics, rules, min_group_size), "quartiles"
    )

    def flag_violation(rule: QualityRule) -> Column:
        q1, q3 = (F.col("quartiles")[rule.name][i] for i in (0, 1))
        margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(rule.least_spread))
        return F.when(
            (rule.value() > q3 + margin)
            | ((rule.value() < q1 - margin) & rule.two_sided),
            rule.name,
        )

    evaluated = salted_lookup_join(metrics, quartiles, _GROUP_COLUMNS, "documents")
    evaluated = evaluated.select(
        *metrics.columns,
        F.array_compact(F.array(*map(flag_violation, rules))).alias("failed_rules")
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def compute_text_metrics(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``text_hash``, ``lang`` and ``source`` with counts over its full text.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_capitals``, ``n_lines`` (lines containing a word), ``n_dup_lines`` (those that duplicate an earlier
    line) and ``n_repeat_words`` (words covered by a trigram that occurs more than once).
    """
    text = F.col("text")
    text_words = F.col("words")
    lines = F.col("lines")
    tokenized = select_texts(documents, text_hash(), *_GROUP_COLUMNS).withColumns(
        {
            "words": words(text),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    counts = {
        "n_words": F.size(text_words),
        "word_chars": F.length(F.concat_ws("", text_words)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(text_words, F.col("windows")),
    }
    return tokenized.withColumn("windows", _sorted_trigram_keys(text_words)).select(
        "doc_id",
        "text_hash",
        *_GROUP_COLUMNS,
        *(count.cast("bigint").alias(name) for name, count in counts.items())
    )


def _sorted_trigram_keys(text_words: Column) -> Column:
    """Pack each trigram's hash (high bits) and position (low bits) into a key, sorted so equal hashes are adjacent."""

    def pack_key(position: Column) -> Column:
        return (
            F.shiftleft(F.hash(*_trigram_at(text_words, position)).cast("bigint"), 32)
            + position
        )

    return F.sort_array(F.transform(indices(F.size(text_words) - 2), pack_key))


def _count_repeated_words(text_words: Column, trigram_keys: Column) -> Column:
    """Count words in repeated trigrams. The few that share a hash are re-sorted by text, so the count is exact."""

    def has_duplicate_hash(key: Column, i: Column) -> Column:
        matches_prev, matches_next = (
            F.shiftright(key.bitwiseXOR(F.get(trigram_keys, i + offset)), 32) == 0
            for offset in (-1, 1)
        )
        return matches_prev | matches_next

    def resolve_trigram(key: Column) -> Column:
        position = key.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *_trigram_at(text_words, position)).alias("words"),
            position.alias("at"),
        )

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            return trigram["words"].isin(
                F.get(trigrams, i - 1)["words"], F.get(trigrams, i + 1)["words"]
            )

        positions = F.transform(
            F.filter(trigrams, is_duplicate),
            lambda trigram: F.array(*(trigram["at"] + offset for offset in range(3))),
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return let(
        F.sort_array(
            F.transform(F.filter(trigram_keys, has_duplicate_hash), resolve_trigram)
        ),
        count_covered_words,
    )


def _trigram_at(text_words: Column, position: Column) -> list[Column]:
    return [text_words[position], text_words[position + 1], text_words[position + 2]]


def _compute_quartiles(
    metrics: DataFrame, rules: Sequence[QualityRule], min_group_size: int
) -> DataFrame:
    """Compute each group's ``quartiles`` per rule. Only sketches are shuffled, so large groups cause no skew."""
    base_passed = ~F.col("base_failed")
    sketches = [
        F.percentile_approx(
            F.when(base_passed, rule.value()), [0.25, 0.75], _SKETCH_ACCURACY
        ).alias(rule.name)
        for rule in rules
    ]
    rollup_stats = metrics.rollup(*_GROUP_COLUMNS).agg(
        F.grouping_id().alias("merged"),
        F.count("*").alias("documents"),
        F.count_if(base_passed).alias("passing"),
        F.struct(*sketches).alias("quartiles"),
    )
    rollup_stats = materialize(rollup_stats, "quartile-levels")
    valid_quartiles = F.when(F.col("passing") >= min_group_size, F.col("quartiles"))
    group_quartiles = rollup_stats.filter("merged = 0").select(
        *_GROUP_COLUMNS, "documents", valid_quartiles.alias("own")
    )
    language_quartiles = rollup_stats.filter("merged = 1").select(
        "lang", valid_quartiles.alias("of_language")
    )
    corpus_quartiles = rollup_stats.filter("merged = 3").select("quartiles").scalar()
    return lookup_join(group_quartiles, language_quartiles, ["lang"]).select(
        *_GROUP_COLUMNS,
        "documents",
        F.coalesce("own", "of_language", corpus_quartiles).alias("quartiles")
    )
