"""Detect credentials in text with known patterns and entropy thresholds, using only built-in DataFrame functions."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.llm.expressions import let, find_pattern_matches

BASE_KINDS = ("assign", "access", "hex")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "[0-9a-f]{24,}"


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet whose runs are flagged if any sliding ``window`` reaches ``min_entropy`` bits per character."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float

    @property
    def candidates(self) -> str:
        """The regex matching runs of at least ``window`` characters from the alphabet."""
        codes = set(map(ord, self.alphabet))
        range_starts = sorted(code for code in codes if code - 1 not in codes)
        range_ends = sorted(code for code in codes if code + 1 not in codes)
        ranges = "".join(
            rf"\x{{{first:x}}}-\x{{{last:x}}}"
            for first, last in zip(range_starts, range_ends)
        )
        return f"[{ranges}]{{{self.window},}}"


CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, window=20, min_entropy=3.0),
    CharacterClass(
        "entropy_base64",
        string.ascii_letters + string.digits + "+/_-",
        window=24,
        min_entropy=4.05,
    ),
    # Smaller alphabets have lower entropy. As above, each threshold detects about 99% of random 32-character tokens.
    CharacterClass(
        "entropy_base32", string.ascii_uppercase + "234567", window=24, min_entropy=3.7
    ),
    CharacterClass(
        "entropy_lower",
        string.ascii_lowercase + string.digits,
        window=24,
        min_entropy=3.75,
    ),
    CharacterClass(
        "entropy_upper",
        string.ascii_uppercase + string.digits,
        window=24,
        min_entropy=3.75,
    ),
)

# High-entropy false positives: numbers, UUIDs, integrity hashes, placeholders, sequential characters,
# and paths or identifiers made of words.
ALLOW_LIST = (
    r"^[0-9]+$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|sample|placeholder|changeme|dummy|redacted",
    r"(?i)0123456789|abcdefghij",
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z])|[/_-][0-9]{0,4}+)++$",
)


def find_secrets(
    docs: DataFrame,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Add a ``secrets`` column with the spans detected in the full ``text``, as (kind, start, end, entropy) structs.

    Offsets are zero-based code points with an exclusive end. Spans are ordered by start, then by kind:

    - 'assign': a password, secret, token or API key assignment, including its value of six or more characters;
    - 'access': an access key id of 20 or more characters;
    - 'hex': 24 or more lowercase hexadecimal digits;
    - each kind in ``classes``: a run of that class's alphabet, with its maximum sliding-window entropy.

    ``allow_list`` suppresses entropy-based spans that contain a match for any of its patterns. The first three
    kinds are never suppressed. Spans of different kinds may overlap.

    The scan needs no shuffle. Duplicate rows are preserved, and empty input gives empty output. Null or empty
    text has no spans. An existing ``secrets`` column is overwritten, and all other columns are preserved.
    """
    text = F.coalesce("text", F.lit(""))
    assignments = F.filter(
        find_pattern_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: F.length(F.regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_LENGTH,
    )
    base_matches = [
        assignments,
        find_pattern_matches(text, _ACCESS_KEY_PATTERN),
        find_pattern_matches(text, _HEX_PATTERN),
    ]
    null_entropy = F.lit(None).cast("double")
    findings = [
        F.transform(matches, lambda match: match.withField("entropy", null_entropy))
        for matches in base_matches
    ]
    findings += [
        _find_high_entropy_runs(text, char_class, allow_list) for char_class in classes
    ]
    kinds = F.array(
        *map(F.lit, [*BASE_KINDS, *(char_class.kind for char_class in classes)])
    )

    def add_rank(rank: int, matches: Column) -> Column:
        return F.transform(
            matches,
            lambda match: _build_struct(
                match, "start", F.lit(rank).alias("rank"), "end", "entropy"
            ),
        )

    def resolve_kind(span: Column) -> Column:
        return _build_struct(
            span, kinds[span["rank"]].alias("kind"), "start", "end", "entropy"
        )

    sorted_spans = F.sort_array(
        F.concat(*(add_rank(rank, matches) for rank, matches in enumerate(findings)))
    )
    return docs.withColumn("secrets", F.transform(sorted_spans, resolve_kind))


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum sliding-window Shannon entropy, in bits per character, of a run of the class's alphabet.

    For character counts c in a window of size w, the entropy is log w - sum(c log c) / w. The sum is updated
    incrementally, since each step only changes the counts of the outgoing and incoming characters.
    """
    window = char_class.window

    def entropy_term(count: Column) -> Column:
        return count * F.log2(F.greatest(count, F.lit(1)))

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        counts = state["counts"]
        old_count = F.get(state["counts"], symbol)
        tail = F.slice(counts, symbol + 2, len(char_class.alphabet))
        return F.struct(
            F.concat(
                F.slice(counts, 1, symbol), F.array(old_count + delta), tail
            ).alias("counts"),
            (
                state["terms"]
                + entropy_term(old_count + delta)
                - entropy_term(old_count)
            ).alias("terms"),
            state["least"].alias("least"),
        )

    def compute_min_term_sum(symbols: Column) -> Column:
        def slide_window(state: Column, index: Column) -> Column:
            trimmed = F.when(
                index >= window, update_count(state, F.get(symbols, index - window), -1)
            ).otherwise(state)
            updated = let(
                trimmed, lambda acc: update_count(acc, F.get(symbols, index), 1)
            )
            is_full = index >= window - 1
            return let(
                updated,
                lambda acc: acc.withField(
                    "least", F.least(acc["least"], F.when(is_full, acc["terms"]))
                ),
            )

        initial_state = F.struct(
            F.array_repeat(F.lit(0), len(char_class.alphabet)).alias("counts"),
            F.lit(0.0).alias("terms"),
            F.lit(None).cast("double").alias("least"),
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )["least"]

    symbols = F.transform(
        F.split(run, ""),
        lambda character: F.position(character, F.lit(char_class.alphabet)) - 1,
    )
    return F.round(
        F.log2(F.lit(window)) - let(symbols, compute_min_term_sum) / window, 6
    )


def _find_high_entropy_runs(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    runs = find_pattern_matches(text, char_class.candidates)
    for pattern in allow_list:
        runs = F.filter(runs, lambda run: ~run["value"].rlike(pattern))
    scored_runs = F.transform(
        runs,
        lambda run: run.withField(
            "entropy", max_window_entropy(run["value"], char_class)
        ),
    )
    return F.filter(scored_runs, lambda run: run["entropy"] >= char_class.min_entropy)


def _build_struct(source: Column, *fields: str | Column) -> Column:
    """Build a struct from ``fields``, treating strings as field names in ``source``."""
    return F.struct(
        *(
            source[field].alias(field) if isinstance(field, str) else field
            for field in fields
        )
    )
