"""Synthetic contact details for hard linkage cases. The same seeds always produce the same details."""

from samefolk.functions.draws import random_int_below, random_choice
from samefolk.functions.sql import array, text

# Value pools for the generated details.
CONSONANTS = "bcdfghjklmnprstvwz"
VOWELS = "aeiou"
STREET_TYPES = ("Street", "Avenue", "Road", "Lane")
UNITS = ("", "", "", ", Apartment 12", ", Suite 7")


def generate_fake_details(*seeds: object) -> dict[str, str]:
    """Return SQL for a fake ``surname``, ``mailbox`` (email local part), ``phone``, ``address`` and ``zipcode``."""

    def fake_digits(salt: str, width: int) -> str:
        return f"lpad(string({random_int_below(10**width, *seeds, text(salt))}), {width}, '0')"

    def choose(salt: str, choices: tuple[str, ...]) -> str:
        return random_choice(choices, *seeds, text(salt))

    def fake_word(salt: str, length: int, initials: str = CONSONANTS.upper()) -> str:
        alphabets = [
            initials,
            *(VOWELS if pos % 2 else CONSONANTS for pos in range(1, length)),
        ]
        letter = f"substr(_letters, int({random_int_below('length(_letters)', *seeds, text(salt), '_place')}) + 1, 1)"
        return f"array_join(transform({array(map(text, alphabets))}, (_letters, _place) -> {letter}), '')"

    mailbox = f"{fake_word('first name', 4, CONSONANTS)} || '.' || {fake_word('surname', 7, CONSONANTS)}"
    street = f"{fake_digits('house', 4)} || ' ' || {fake_word('street', 6)} || ' ' || {choose('kind', STREET_TYPES)}"
    return {
        "surname": fake_word("surname", 7),
        "mailbox": mailbox,
        "phone": f"concat_ws('-', {fake_digits('area', 3)}, {fake_digits('exchange', 3)}, {fake_digits('line', 4)})",
        "address": f"{street} || {choose('unit', UNITS)} || ', ' || {fake_word('town', 5)}",
        "zipcode": f"{fake_digits('zone', 5)} || '-' || {fake_digits('route', 4)}",
    }
