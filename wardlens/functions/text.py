"""Column expressions for free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A maximal run of letters, decimal digits and dots between two digits. The quantifiers are
# possessive, so long tokens cannot overflow the regex engine's stack.
TOKEN = r"(?:\p{L}++|\p{Nd}++(?:\.\p{Nd}++)*+)++"


def lower_case(text: Column | str) -> Column:
    """Lowercase text using Unicode rules; a plain ``lower`` would depend on the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def split_tokens(text: Column | str) -> Column:
    """Split text into tokens, preserving case and order."""
    return F.regexp_extract_all(text, F.lit(TOKEN), 0)


def tokenize(text: Column | str) -> Column:
    """The tokens of the lower-cased text: ``Gave 2.5mg, X-ray.`` gives gave, 2.5mg, x, ray."""
    return split_tokens(lower_case(text))


def _escape_regex(text: str) -> str:
    return "".join(char if char.isalnum() else f"\\{char}" for char in text)


def contains_ignoring_case(
    text: Column | str, term: str, ascii_only: bool = False
) -> Column:
    """Check whether the text contains the literal ``term``, ignoring case."""
    return F.regexp_like(
        text, F.lit(("(?i)" if ascii_only else "(?iu)") + _escape_regex(term))
    )


def holds_regex(text: Column | str, pattern: str) -> Column:
    """Check whether a regular expression matches anywhere in the text, ignoring case."""
    return F.regexp_like(text, F.lit(f"(?iu){pattern}"))


def fits_wildcards(text: Column | str, pattern: str) -> Column:
    """Check whether the entire text matches a LIKE-style pattern, ignoring ASCII case.

    ``%`` matches zero or more characters, ``_`` matches exactly one, and all other characters are literal.
    """
    regex = "".join(
        {"%": ".*", "_": "."}.get(char) or _escape_regex(char) for char in pattern
    )
    return F.regexp_like(text, F.lit(rf"(?is)\A{regex}\z"))
