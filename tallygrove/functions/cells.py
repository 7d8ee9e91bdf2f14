"""SQL expressions for cleaning and casting CSV cells, shared by all CSV readers."""

from collections.abc import Callable, Sequence

from tallygrove.functions.expressions import finite_or_null, literal

# Cell values treated as missing unless a file overrides them.
MISSING_TOKENS = ("", "NA", "NaN", "nan")

# Code points with the Unicode White_Space property.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    *(0x20, 0x85, 0xA0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))

# Validate before casting, because Spark's casts also accept forms such as 1.5d or Infinity.
_DECIMAL_NUMBER = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"
_WHOLE_NUMBER = r"\A[+-]?+[0-9]++\z"


def strip(cell: str) -> str:
    """Trim leading and trailing whitespace from the cell."""
    return f"btrim({cell}, {literal(WHITE_SPACE)})"


def clean_if_quoted(cell: str, clean: Callable[[str], str]) -> str:
    """Remove enclosing double quotes and apply ``clean``. Unquoted cells are left unchanged."""
    is_quoted = (
        f"""startswith({cell}, '"') AND endswith({cell}, '"') AND length({cell}) > 1"""
    )
    return (
        f"if({is_quoted}, {clean(f'substring({cell}, 2, length({cell}) - 2)')}, {cell})"
    )


def token_array(tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Build an array expression from the missing-value tokens."""
    return f"CAST(array({', '.join(map(literal, tokens))}) AS ARRAY<STRING>)"


def null_if_missing(cell: str, tokens: str) -> str:
    """Replace the cell with NULL if it is in the ``tokens`` array."""
    return f"if(array_contains({tokens}, {cell}), NULL, {cell})"


def as_float(cell: str) -> str:
    """Cast the cell to double, or return NULL if it is not a finite decimal number."""
    number = finite_or_null(f"try_cast({cell} AS DOUBLE)")
    return f"if({cell} RLIKE {literal(_DECIMAL_NUMBER)}, {number}, NULL)"


def as_int(cell: str) -> str:
    """Cast the cell to bigint, or return NULL if it is not a 64-bit integer."""
    return (
        f"if({cell} RLIKE {literal(_WHOLE_NUMBER)}, try_cast({cell} AS BIGINT), NULL)"
    )


def as_text(cell: str) -> str:
    """Return the cell unchanged."""
    return cell


CONVERSIONS = {"int": as_int, "float": as_float, "str": as_text}
