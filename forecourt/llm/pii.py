"""Detect PII by matching candidate spans with regexes, validating them, and scoring them using context words.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.frames import map_text

BASE_KINDS = ("email", "ip", "card", "phone")
CONTEXT_BEFORE, CONTEXT_AFTER = 48, 24
CONTEXT_WEIGHT = 0.3

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "score": pa.float64(),
        }
    )
)

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_CONTEXT_WORD = re.compile(r"(?<![^\W\d_])[^\W\d_]+")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    ``propose`` returns candidate (start, end) pairs and only runs on texts that match the RE2 prefilter ``hint``.
    Candidates that pass the ``confirm`` validator get the base ``score``. A ``supporting`` context word raises the
    score, and a ``contrary`` one lowers it.
    """

    kind: str
    hint: str
    propose: Callable[[str], Iterable[tuple[int, int]]]
    confirm: Callable[[str], bool]
    score: float
    supporting: Sequence[str] = ()
    contrary: Sequence[str] = ()

    def spans(self, text: str) -> Iterator[tuple[str, int, int, float]]:
        """Yield (kind, start, end, score) for each candidate that passes validation."""
        for start, end in self.propose(text):
            if self.confirm(text[start:end]):
                context = _get_context_words(text, start, end)
                evidence = bool(context.intersection(self.supporting)) - bool(
                    context.intersection(self.contrary)
                )
                yield self.kind, start, end, round(
                    min(1.0, max(0.0, self.score + CONTEXT_WEIGHT * evidence)), 6
                )


def matching(pattern: str) -> Callable[[str], Iterable[tuple[int, int]]]:
    """Build a finder for leftmost, non-overlapping matches. Substrings of a rejected match are not retried."""
    compiled = re.compile(pattern)
    return lambda text: (match.span() for match in compiled.finditer(text))


def passes_luhn(digits: str) -> bool:
    """Return whether a string of digits has a valid Luhn checksum."""
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def passes_mod_97(iban: str) -> bool:
    """Return whether an IBAN, given without spaces, has a valid mod-97 checksum."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )


def _find_email_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Find email spans by scanning left from each '@'. Trying every start would be quadratic on a run of letters."""
    min_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
        min_start = domain.end() if start < domain.start() else start


def _find_iban_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Find IBAN spans. A match may include trailing uppercase words, so drop trailing groups until it validates."""
    last_end = 0
    for match in re.finditer(
        r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b)", text
    ):
        value = match[1] if match.start() >= last_end else ""
        while value and not _is_iban(value):
            value = value.rpartition(" ")[0]
        if value:
            yield match.start(), (last_end := match.start() + len(value))


def _extract_digits(value: str) -> str:
    return "".join(filter(str.isdigit, value))


def _is_ipv4(value: str) -> bool:
    octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_ipv6(value: str) -> bool:
    try:
        return (
            ipaddress.IPv6Address(value).is_global
            and len(re.findall("[^:]+", value)) > 2
        )
    except ValueError:
        return False


def _is_card(value: str) -> bool:
    return 13 <= len(_extract_digits(value)) <= 19 and passes_luhn(
        _extract_digits(value)
    )


def _is_phone(value: str) -> bool:
    return 9 <= len(_extract_digits(value)) <= 15


def _is_iban(value: str) -> bool:
    return 15 <= len(iban := value.replace(" ", "")) <= 34 and passes_mod_97(iban)


def _is_routing_number(value: str) -> bool:
    return (
        sum(int(digit) * weight for digit, weight in zip(value, [3, 7, 1] * 3)) % 10
        == 0
    )


def _is_social_security_number(value: str) -> bool:
    area, group, serial = map(int, value.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _get_context_words(text: str, start: int, end: int) -> set[str]:
    """Return the lowercased whole words in the context window around a span."""
    window_end = end + CONTEXT_AFTER
    after = [
        word[0]
        for word in _CONTEXT_WORD.finditer(text, end, window_end + 1)
        if word.end() <= window_end
    ]
    return {
        word.lower()
        for word in _CONTEXT_WORD.findall(text, max(0, start - CONTEXT_BEFORE), start)
        + after
    }


_NETWORK_WORDS = ("ip", "ipv", "address", "host", "server", "client", "login")
_PHONE_WORDS = (
    "phone",
    "telephone",
    "tel",
    "call",
    "mobile",
    "cell",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_REFERENCE_WORDS = ("order", "invoice", "isbn", "serial", "tracking", "sku", "part")

RECOGNIZERS = (
    Recognizer(
        "email",
        "@",
        _find_email_candidates,
        bool,
        0.8,
        ("email", "mail", "contact", "write"),
        ("git", "ssh", "scp"),
    ),
    Recognizer(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        matching(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        _is_ipv4,
        0.6,
        _NETWORK_WORDS,
        ("version", "release", "build", "section", "firmware"),
    ),
    Recognizer(
        "card",
        "[0-9](?:[ -]?[0-9]){12}",
        matching(r"[0-9](?:[ -]?[0-9])++"),
        _is_card,
        0.6,
        (
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "amex",
            "karte",
            "kreditkarte",
            "carte",
            "tarjeta",
        ),
        _REFERENCE_WORDS,
    ),
    Recognizer(
        "phone",
        r"\+[0-9]",
        matching(r"\+[0-9][ ().0-9-]+[0-9]"),
        _is_phone,
        0.6,
        _PHONE_WORDS,
        _REFERENCE_WORDS,
    ),
    Recognizer(
        "iban",
        "[A-Z]{2}[0-9]{2}",
        _find_iban_candidates,
        _is_iban,
        0.8,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    Recognizer(
        "ipv6",
        ":[0-9A-Fa-f]{0,4}:",
        matching(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])"),
        _is_ipv6,
        0.6,
        _NETWORK_WORDS,
    ),
    Recognizer(
        "ssn",
        "[0-9]{3}-[0-9]{2}-[0-9]{4}",
        matching(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        _is_social_security_number,
        0.5,
        ("ssn", "social", "security", "taxpayer"),
        _REFERENCE_WORDS,
    ),
    Recognizer(
        "routing",
        r"\b[0-9]{9}\b",
        matching(r"\b[0-9]{9}\b"),
        _is_routing_number,
        0.3,
        ("routing", "aba", "transit"),
    ),
    Recognizer(
        "local_phone",
        "[0-9]{3}[ .-][0-9]{4}",
        matching(
            r"(?<![\w+(])(?<![0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)"
        ),
        _is_phone,
        0.3,
        _PHONE_WORDS,
        _REFERENCE_WORDS,
    ),
)


def find_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Add a ``personal_data`` column with the PII spans in the full ``text``, as (kind, start, end, score) structs.

    Offsets are zero-based code points with an exclusive end. Spans are ordered by their position in ``recognizers``,
    then by start, and different kinds may overlap. Validated spans of ``BASE_KINDS`` are always reported; others
    must score at least ``min_score``. By default, routing and local phone numbers need a supporting context word.

    The scan needs no shuffle. Duplicate rows are preserved, and empty input gives empty output. Null or empty
    text has no spans. An existing ``personal_data`` column is overwritten, and all other columns are preserved.
    """

    def find_spans(texts: pa.Array) -> pa.Array:
        return pa.array(_scan(texts, min_score, recognizers), _SPANS_TYPE)

    return docs.withColumn(
        "personal_data", map_text(F.col("text"), find_spans, _SPANS_TYPE)
    )


def redact_pii(
    docs: DataFrame,
    min_score: float = 0.5,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> DataFrame:
    """Replace each span that ``find_pii`` detects in ``text`` with a placeholder for its kind, such as '<EMAIL>'.

    Overlapping spans are merged and take the kind of the first span. Null text stays null.
    """

    def redact(texts: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), _scan(texts, min_score, recognizers))
        return pa.array(
            [_mask_spans(text, spans) if spans else text for text, spans in rows],
            pa.string(),
        )

    return docs.withColumn("text", map_text(F.col("text"), redact, pa.string()))


def _scan(
    texts: pa.Array, min_score: float, recognizers: Sequence[Recognizer]
) -> list[list[tuple]]:
    spans_by_row = [[] for _ in range(len(texts))]
    for recognizer in recognizers:
        threshold = 0 if recognizer.kind in BASE_KINDS else min_score
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, recognizer.hint)
        ).to_pylist():
            spans_by_row[row] += [
                span
                for span in recognizer.spans(texts[row].as_py())
                if span[-1] >= threshold
            ]
    return spans_by_row


def _mask_spans(text: str, spans: list[tuple]) -> str:
    parts, last_end = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: span[1]):
        if start >= last_end:
            parts += [text[last_end:start], f"<{kind.upper()}>"]
        last_end = max(last_end, end)
    return "".join([*parts, text[last_end:]])
