"""Detect and redact credentials using known formats and sliding-window Shannon entropy.

All logic runs as per-row column expressions, with no shuffle and no Python UDFs.
"""

import math
import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hitloom.llm.arrays import indices, let, prefix_scan
from hitloom.llm.corpus import DOCUMENT_COLUMNS, select_texts


@dataclass(frozen=True)
class SecretFormat:
    """A regex rule that flags the leftmost matches of ``pattern`` that also contain a match of ``confirmation``."""

    kind: str
    pattern: str
    confirmation: str = ""


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags runs of ``alphabet`` where any ``window`` reaches ``min_entropy`` bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


_VALUE_PATTERN = "[A-Za-z0-9+/_.=-]"
_ASSIGNMENT_PATTERN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
)
SECRET_FORMATS = (
    SecretFormat(
        "assign",
        f"{_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}+",
        confirmation=rf"\A{_ASSIGNMENT_PATTERN}{_VALUE_PATTERN}{{12}}",
    ),
    SecretFormat("access", "AKIA[A-Z0-9]{14,}"),
    SecretFormat("hex", "[0-9a-f]{16,}"),
)

# Each threshold is about two standard deviations below the mean entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_entropy=3.0),
    CharacterClass(
        "entropy_base36",
        string.ascii_uppercase + string.digits,
        window=20,
        min_entropy=3.5,
    ),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_entropy=4.0,
    ),
    CharacterClass(
        "entropy_base36_lower",
        string.ascii_lowercase + string.digits,
        window=20,
        min_entropy=3.5,
    ),
    CharacterClass(
        "entropy_base64_short",
        string.ascii_letters + string.digits + "+/_-",
        window=20,
        min_entropy=3.75,
    ),
)

# High-entropy false positives. Each pattern must match the entire candidate.
ALLOWLIST_PATTERNS = (
    r"[0-9/_+-]+",  # numbers and dates
    r"[a-z/_+-]+|[A-Z/_+-]+",  # all-lowercase or all-uppercase words
    r"(?:[A-Z]?[a-z]{2,}+|[a-z]?[0-9]*+[/_+-])++[a-z]?[0-9]*+",  # camel case, paths and slugs
    r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",  # UUIDs
    r"(?i:.*(?:example|sample|placeholder|dummy|abcdefghij|0123456789).*)",  # placeholders and sequential characters
)


@dataclass(frozen=True)
class SecretScanner:
    """A configurable secret detector. ``allowed`` suppresses entropy findings only, never known-format matches."""

    formats: Sequence[SecretFormat] = SECRET_FORMATS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allowed: Sequence[str] = ALLOWLIST_PATTERNS

    def scan(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and the ``spans`` of secrets in its full ``text``.

        A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points. Spans are sorted by
        start, then by rule order; spans of different kinds may overlap. A null or empty text has no
        spans. Duplicate rows and rows with null ids are preserved, other columns are ignored, and empty
        input returns no rows.
        """
        return select_texts(documents).select(
            "doc_id", let(F.col("text"), self._spans).alias("spans")
        )

    def redact(self, documents: DataFrame, mask: str = "[SECRET]") -> DataFrame:
        """Replace each group of overlapping secret spans with ``mask`` and update ``n_chars``.

        All rows are kept, and rows without secrets are unchanged, including nulls. Extra columns are dropped.
        """
        text = F.col("text")
        masked = let(
            self._spans(text),
            lambda spans: F.when(F.size(spans) > 0, _mask_spans(text, spans, mask)),
        )
        updates = {
            "text": F.coalesce("masked", "text"),
            "n_chars": F.coalesce(F.length("masked"), "n_chars"),
        }
        return (
            documents.select(*DOCUMENT_COLUMNS, masked.alias("masked"))
            .withColumns(updates)
            .drop("masked")
        )

    def _spans(self, text: Column) -> Column:
        matches_by_rule = [
            _find_format_matches(text, rule) for rule in self.formats
        ] + [self._random(text, rule) for rule in self.classes]
        kinds = F.lit([rule.kind for rule in (*self.formats, *self.classes)])
        ranked_spans = F.transform(
            F.array(*matches_by_rule),
            lambda matches, rank: F.transform(
                matches,
                lambda m: _named_struct(start=m["start"], rank=rank, end=m["end"]),
            ),
        )
        return F.transform(
            F.sort_array(F.flatten(ranked_spans)),
            lambda span: _named_struct(
                kind=kinds[span["rank"]], start=span["start"], end=span["end"]
            ),
        )

    def _random(self, text: Column, char_class: CharacterClass) -> Column:
        def is_secret(candidate: Column) -> Column:
            is_allowed = candidate["value"].rlike(rf"\A(?:{'|'.join(self.allowed)})\z")
            entropy = max_window_entropy(
                candidate["value"], char_class.alphabet, char_class.window
            )
            return ~is_allowed & (entropy >= char_class.min_entropy)

        escaped_alphabet = "".join(
            rf"\x{{{ord(character):x}}}" for character in char_class.alphabet
        )
        return F.filter(
            _find_matches(text, f"[{escaped_alphabet}]{{{char_class.window},}}"),
            is_secret,
        )


def max_window_entropy(value: Column, alphabet: str, window_size: int) -> Column:
    """Return the maximum Shannon entropy, in bits, over all sliding windows of a string drawn from ``alphabet``.

    The entropy is ``log2(window_size) - mass / window_size``, where ``mass`` sums ``c * log2(c)`` over the
    window's character counts. Each step changes at most two counts, so ``mass`` is updated incrementally.
    """
    mass_by_count = [
        count * math.log2(count) if count else 0.0 for count in range(window_size + 2)
    ]
    mass_deltas = F.lit(
        [after - before for before, after in zip(mass_by_count, mass_by_count[1:])]
    )

    def compute_min_mass(symbols: Column) -> Column:
        def advance_window(state: Column, i: Column) -> Column:
            counts = state["counts"]
            incoming = symbols[i]
            outgoing = F.get(symbols, i - window_size)
            removed_mass = F.when(
                i >= window_size, mass_deltas[counts[outgoing] - 1]
            ).otherwise(0.0)
            mass = (
                state["mass"]
                - removed_mass
                + mass_deltas[
                    counts[incoming] - outgoing.eqNullSafe(incoming).cast("int")
                ]
            )
            return _named_struct(
                counts=F.transform(
                    counts,
                    lambda count, s: count
                    + (incoming == s).cast("int")
                    - outgoing.eqNullSafe(s).cast("int"),
                ),
                mass=mass,
                least=F.when(i >= window_size - 1, F.least(state["least"], mass)),
            )

        initial_state = _named_struct(
            counts=F.array_repeat(F.lit(0), len(alphabet)),
            mass=F.lit(0.0),
            least=F.lit(math.inf),
        )
        return F.aggregate(indices(F.size(symbols)), initial_state, advance_window)[
            "least"
        ]

    symbols = F.transform(
        F.split(value, ""), lambda character: F.position(character, F.lit(alphabet)) - 1
    )
    # Round off accumulated floating-point error, which could flip the comparison for an entropy at the threshold.
    return F.round(
        math.log2(window_size) - let(symbols, compute_min_mass) / window_size, 9
    )


def _find_format_matches(text: Column, secret_format: SecretFormat) -> Column:
    return F.filter(
        _find_matches(text, secret_format.pattern),
        lambda match: match["value"].rlike(secret_format.confirmation),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return each match's ``value``, ``start`` and ``end``, using a prefix sum of gap and match lengths."""

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            operator.add,
        )
        matches = F.zip_with(
            values,
            ends,
            lambda value, end: _named_struct(
                value=value, start=end - F.length(value), end=end
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace spans with ``mask`` by joining the gaps between the running maximum end and the next span's start."""

    def join_gaps(characters: Column) -> Column:
        def extract_gap(start: Column, end: Column) -> Column:
            gap_chars = F.transform(
                indices(end - start), lambda i: characters[start + i]
            )
            return F.when(end >= start, F.array_join(gap_chars, ""))

        gap_starts = F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)
        return F.array_join(
            F.zip_with(
                gap_starts,
                F.array_append(spans["start"], F.size(characters)),
                extract_gap,
            ),
            mask,
        )

    # Index into a character array: substring scans from the start of the text, which is quadratic with many spans.
    return let(F.split(text, ""), join_gaps)


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
