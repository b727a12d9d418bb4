"""Generate common data entry variants of contact details.

Each function maps variant names to expressions. These evaluate to null for invalid input: a null, a name
without words, or an email without exactly one '@'.
"""

from collections.abc import Callable, Mapping

from samefolk.functions.sql import let
from samefolk.functions.text import digits, local_part, words

# Values inserted by the email variants.
EMAIL_ALIAS = "+shop"
OTHER_DOMAIN = "othermail.test"

# Values inserted by the phone variants.
FALLBACK_AREA_CODE = "555"
COUNTRY_CODE = "+1"

# Replacements and suffix used by the address variants.
STREET_ABBREVIATIONS = {"Street": "St", "Avenue": "Ave", "Road": "Rd"}
STREET_EXPANSIONS = {"St": "Street", "Ave": "Avenue"}
UNIT_ABBREVIATIONS = {"Apartment": "Apt", "Suite": "Ste"}
ADDED_UNIT = ", Apt 3"


def name_forms(name: str) -> dict[str, str]:
    """Generate name variants: initials, concatenated words and reversed order."""
    first = "element_at(_words, 1)"
    last = "element_at(_words, -1)"
    all_but_first = "slice(_words, 2, size(_words))"
    all_but_last = "slice(_words, 1, size(_words) - 1)"

    def join_if_multiword(*parts: str) -> str:
        return f"IF(size(_words) > 1, concat_ws(' ', {', '.join(parts)}), {name})"

    variants = _null_unless(
        "size(_words) > 0",
        same=name,
        initial_dot=f"concat_ws(' ', left({first}, 1) || '.', {all_but_first})",
        joined="array_join(_words, '')",
        initials=f"concat_ws(' ', transform({all_but_last}, _word -> left(_word, 1)), {last})",
        initial_last=join_if_multiword(f"left({first}, 1)", last),
        reversed=join_if_multiword(last, first),
        last_initial=join_if_multiword(all_but_last, f"left({last}, 1)"),
    )
    return {
        variant: let("_words", words(name), expr) for variant, expr in variants.items()
    }


def email_forms(email: str) -> dict[str, str]:
    """Generate email variants: mailbox aliases and the same local part at another domain."""
    local = local_part(email)
    at_domain = f"'@' || substring_index({email}, '@', -1)"
    return _null_unless(
        f"regexp_count({email}, '@') = 1",
        same=email,
        no_dots=f"replace({local}, '.', '') || {at_domain}",
        first_segment=f"substring_index({local}, '.', 1) || {at_domain}",
        alias=f"{local} || '{EMAIL_ALIAS}' || {at_domain}",
        other_domain=f"{local} || '@{OTHER_DOMAIN}'",
    )


def phone_forms(phone: str) -> dict[str, str]:
    """Generate phone variants: common ten-digit formats and a typo in the last digit."""
    with_area_code = (
        f"IF(length(_typed) < 10, '{FALLBACK_AREA_CODE}' || right(_typed, 7), _typed)"
    )
    number = let("_typed", digits(phone), with_area_code)
    area_code = "substr(_number, 1, 3)"
    local_number = "substr(_number, 4, 3) || '-' || substr(_number, 7, 4)"
    formats = {
        "digits": "_number",
        "dashed": f"{area_code} || '-' || {local_number}",
        "parens": f"'(' || {area_code} || ') ' || {local_number}",
        "typo": _replace_last_character(
            "_number", "translate(right(_number, 1), '0123456789', '1234567890')"
        ),
        "country": f"'{COUNTRY_CODE}-' || {area_code} || '-' || {local_number}",
    }
    return {"same": phone} | {
        variant: let("_number", number, expr) for variant, expr in formats.items()
    }


def address_forms(address: str) -> dict[str, str]:
    """Generate address variants: abbreviated or expanded words, an added unit, and a typo in the last letter."""
    with_typo = _replace_last_character(address, f"chr(ascii(right({address}, 1)) + 1)")
    return _null_unless(
        f"{address} IS NOT NULL",
        same=address,
        abbreviated=_replace_all(address, STREET_ABBREVIATIONS),
        expanded=_replace_all(
            address, STREET_EXPANSIONS, within="(?<![A-Za-z0-9]){}(?![A-Za-z0-9])"
        ),
        short_unit=_replace_all(address, UNIT_ABBREVIATIONS),
        added_unit=f"IF(contains({address}, 'Apt'), {address}, {address} || '{ADDED_UNIT}')",
        typo=f"IF(right({address}, 1) RLIKE '[A-Za-z]', {with_typo}, {address})",
    )


VARIANT_GENERATORS: Mapping[str, Callable[[str], dict[str, str]]] = {
    "name": name_forms,
    "email": email_forms,
    "phone": phone_forms,
    "address": address_forms,
}


def _null_unless(condition: str, **variants: str) -> dict[str, str]:
    return {
        variant: f"IF({condition}, {expr}, NULL)" for variant, expr in variants.items()
    }


def _replace_last_character(text: str, character: str) -> str:
    return f"left({text}, length({text}) - 1) || {character}"


def _replace_all(text: str, replacements: Mapping[str, str], within: str = "{}") -> str:
    for word, replacement in replacements.items():
        text = f"regexp_replace({text}, '{within.format(word)}', '{replacement}')"
    return text
