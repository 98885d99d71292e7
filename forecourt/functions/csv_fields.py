"""Parse CSV records and validate their fields.

Spark's CSV reader applies one schema to all files, supports a single null token and can't distinguish records
with too few fields from those with too many. Deliveries need per-file handling of all three, so records are
parsed with SQL expressions. The functions take and return SQL strings because they are mostly used in SQL lambdas.
"""

# Tokens treated as missing values, whether quoted or not.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Validation patterns per data type. Casts alone are too lenient: they trim whitespace and accept '2024-6'.
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TYPE_PATTERNS = {
    "bigint": r"[+-]?[0-9]+",
    "double": r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
    "date": _DATE,
    "timestamp_ntz": _DATE + r"( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
    "boolean": r"(?i:true|false)",
}

# Possessive quantifiers avoid recursion in Java's regex engine, so long fields can't overflow the stack.
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA = rf',((?:"{_QUOTED_TEXT}")?+[^,]*+)'
# Matches an opening quote, an escaped (doubled) quote or a closing quote. Group 1 captures the text to keep.
_QUOTES = r'\A"|"("|(?s:.*+))'


def split_fields(record: str) -> str:
    """Split a record into fields and unquote them. Quotes inside an unquoted field are treated as literals."""
    raw_fields = f"regexp_extract_all(',' || {record}, r'{_FIELD_AFTER_COMMA}')"
    unquoted = (
        f"""IF(startswith(raw, '"'), regexp_replace(raw, r'{_QUOTES}', '$1'), raw)"""
    )
    return f"""IF(contains({record}, '"'), transform({raw_fields}, raw -> {unquoted}), split({record}, ','))"""


def is_missing(field: str) -> str:
    """Check whether a field is a missing-value token, or is null because its record has too few fields."""
    return f"coalesce({field} IN ({', '.join(map(repr, MISSING_TOKENS))}), true)"


def is_complete(fields: str, header: str) -> str:
    """Check whether a record has exactly one non-missing value per header column."""
    return f"(size({fields}) = size({header}) AND NOT exists({fields}, field -> {is_missing('field')}))"


def fits(field: str, data_type: str) -> str:
    """Check whether a field is valid for ``data_type``. Types not in ``TYPE_PATTERNS`` only need a successful cast."""
    is_castable = f"try_cast({field} AS {data_type}) IS NOT NULL"
    pattern = TYPE_PATTERNS.get(data_type)
    return (
        rf"({field} RLIKE r'\A{pattern}\z' AND {is_castable})"
        if pattern
        else f"({is_castable})"
    )
