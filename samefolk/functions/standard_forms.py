"""Standardize contact details to a canonical form.

The results are for matching, not for contacting customers. Values that are empty after standardization become null.
"""

import unicodedata
from collections.abc import Callable, Mapping

from samefolk.functions.text import ascii_lower, digits, split_camel_case, words

# Standard abbreviations for address words.
ADDRESS_ABBREVIATIONS = {
    "apartment": "apt",
    "avenue": "ave",
    "boulevard": "blvd",
    "court": "ct",
    "drive": "dr",
    "lane": "ln",
    "road": "rd",
    "street": "st",
    "suite": "ste",
}

# Maps accented Latin letters to their base letters.
BASE_LETTERS = {
    chr(code): parts[0]
    for code in range(0xC0, 0x180)
    if len(parts := unicodedata.normalize("NFD", chr(code))) > 1
}


def standard_name(name: str) -> str:
    """Strip accents, then normalize and sort the words, so 'Holt, Renee' and 'ReneeHolt' both become 'holt renee'."""
    return f"nullif(array_join(sort_array({_normalize_words(split_camel_case(_strip_accents(name)))}), ' '), '')"


def standard_email(email: str) -> str:
    """Lowercase the email and remove whitespace, any '+' alias, and dots before the '@'."""
    return rf"nullif(regexp_replace({ascii_lower(email)}, r'\s|([.]|[+][^@]*)(?=[^@]*@)', ''), '')"


def standard_phone(phone: str) -> str:
    """Keep the last ten digits before any extension, which drops the country code."""
    number = f"substring_index({ascii_lower(phone)}, 'x', 1)"
    return f"nullif(right({digits(number)}, 10), '')"


def standard_address(address: str) -> str:
    """Normalize the words, apply standard abbreviations, and join them on one line."""
    cases = " ".join(
        f"WHEN '{word}' THEN '{abbreviation}'"
        for word, abbreviation in ADDRESS_ABBREVIATIONS.items()
    )
    abbreviated = f"transform({_normalize_words(_strip_accents(address))}, _word -> CASE _word {cases} ELSE _word END)"
    return f"nullif(array_join({abbreviated}, ' '), '')"


def standard_zipcode(zipcode: str) -> str:
    """Format as a five-digit ZIP or ZIP+4, restoring leading zeros lost when the value was stored as a number.

    Values in any other format are only trimmed.
    """
    trimmed = f"trim({zipcode})"
    nine_digits = f"lpad({digits(zipcode)}, 9, '0')"
    return rf"""
        CASE WHEN {trimmed} RLIKE r'\A[0-9]{{1,5}}\z' THEN lpad({trimmed}, 5, '0')
             WHEN {trimmed} RLIKE r'\A[0-9]{{1,5}}[- ]?[0-9]{{4}}\z'
             THEN left({nine_digits}, 5) || '-' || right({nine_digits}, 4)
             ELSE nullif({trimmed}, '') END"""


STANDARDIZERS: Mapping[str, Callable[[str], str]] = {
    "name": standard_name,
    "email": standard_email,
    "phone": standard_phone,
    "address": standard_address,
    "zipcode": standard_zipcode,
}


def _strip_accents(text: str) -> str:
    translated = f"translate({text}, '{''.join(BASE_LETTERS)}', '{''.join(BASE_LETTERS.values())}')"
    return rf"regexp_replace({translated}, r'\p{{InCombiningDiacriticalMarks}}', '')"


def _normalize_words(text: str) -> str:
    return words(f"""translate({ascii_lower(text)}, '.,"', '   ')""")
