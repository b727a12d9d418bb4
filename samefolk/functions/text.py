"""Text normalization. Case folding is ASCII-only, so results are locale-independent."""

from string import ascii_lowercase, ascii_uppercase


def ascii_lower(text: str) -> str:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def digits(text: str) -> str:
    """Remove all characters except 0-9."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def strip_formatting(text: str) -> str:
    """Lowercase A-Z and remove ASCII punctuation, spaces and control characters."""
    return rf"regexp_replace({ascii_lower(text)}, r'[\p{{ASCII}}&&[^a-z0-9]]+', '')"


def split_camel_case(text: str) -> str:
    """Insert a space at each camel case boundary: 'MiraHolt' becomes 'Mira Holt'."""
    return f"regexp_replace({text}, '([a-z])([A-Z])', '$1 $2')"


def local_part(email: str) -> str:
    """Return the text before the first '@', or the whole string if there is none."""
    return f"substring_index({email}, '@', 1)"


def words(text: str) -> str:
    """Split on ASCII whitespace into an array of non-empty tokens."""
    return rf"regexp_extract_all({text}, r'\S+', 0)"


def trigrams(text: str) -> str:
    """Return an array of the distinct code point trigrams."""
    ngrams = f"transform(sequence(1, length({text}) - 2), _start -> substr({text}, _start, 3))"
    return f"IF(length({text}) < 3, array(), array_distinct({ngrams}))"
