"""String similarity over Unicode code points."""

from collections.abc import Sequence

from samefolk.functions.sql import array, double, let

# Winkler (1990): the prefix scaling factor, the maximum prefix length, and the Jaro score above which to boost.
PREFIX_SCALE = 0.1
PREFIX_LENGTH = 4
BOOST_THRESHOLD = 0.7

# Round to this many decimals before threshold checks, so floating-point error never decides an agreement level.
TESTED_DECIMALS = 9


def jaro(left: str, right: str) -> str:
    """Compute Jaro similarity: null if either string is null, 0 if either is empty.

    Each character of ``left`` matches the first unmatched equal character of ``right`` in the match window. Equal
    characters match left to right, so the search can resume after that character's previous match. The accumulator
    therefore only stores the matched characters and their positions, most recent first.
    """
    last_match_pos = "get(_found.places, instr(_found.letters, _letter) - 1)"
    next_pos = (
        f"locate(_letter, {right}, greatest(1, _at - _reach, {last_match_pos} + 1))"
    )
    add_match = """
        IF(_place = 0 OR _place > _at + _reach,
           _found,
           named_struct('letters', _letter || _found.letters, 'places', array(_place) || _found.places))"""
    out_of_order = f"""
        size(filter(
            sort_array(_found.places, false),
            (_place, _rank) -> substr({right}, _place, 1) != substr(_found.letters, _rank + 1, 1)))"""
    matches = "size(_found.places)"
    similarity = f"""
        aggregate(
            sequence(1, length({left})),
            named_struct('letters', '', 'places', CAST(array() AS ARRAY<INT>)),
            (_found, _at) -> {let("_letter", f"substr({left}, _at, 1)", let("_place", next_pos, add_match))},
            _found -> IF({matches} = 0, 0D, (
                {matches} / length({left}) + {matches} / length({right})
                + ({matches} - {out_of_order} DIV 2) / {matches}) / 3))"""
    radius = f"greatest(int(greatest(length({left}), length({right})) DIV 2) - 1, 0)"
    return f"""
        CASE WHEN {left} IS NULL OR {right} IS NULL THEN NULL
             WHEN {left} = '' OR {right} = '' THEN 0D
             ELSE {let("_reach", radius, similarity)} END"""


def jaro_winkler(left: str, right: str) -> str:
    """Compute Jaro similarity with Winkler's bonus for a common prefix."""
    return let("_jaro", jaro(left, right), with_winkler_bonus("_jaro", left, right))


def with_winkler_bonus(jaro_score: str, left: str, right: str) -> str:
    """Compute Jaro-Winkler similarity from ``jaro_score``, the name of the strings' precomputed Jaro similarity."""
    should_boost = f"round({jaro_score}, {TESTED_DECIMALS}) > {double(BOOST_THRESHOLD)}"
    boosted_score = f"{jaro_score} + {_bonus_rate(left, right)} * (1 - {jaro_score})"
    return f"IF({should_boost}, {boosted_score}, {jaro_score})"


def jaro_winkler_bounds_met(left: str, right: str, bounds: Sequence[float]) -> str:
    """Count how many of the positive ``bounds`` the Jaro-Winkler similarity of two non-null strings meets.

    Most non-matching pairs share too few characters to meet any threshold. A cheap upper bound prunes those, so
    character-by-character matching only runs on the rest.
    """
    cutoff = double(min(bounds) - 10**-TESTED_DECIMALS)
    similarity = f"round({jaro_winkler(left, right)}, {TESTED_DECIMALS})"
    met_count = " + ".join(f"int(_similarity >= {double(bound)})" for bound in bounds)
    return f"""
        CASE WHEN {left} = '' OR {right} = '' THEN 0
             WHEN {_jaro_winkler_upper_bound(left, right)} < {cutoff} THEN 0
             WHEN {_jaro_winkler_upper_bound(right, left)} < {cutoff} THEN 0
             ELSE {let("_similarity", similarity, met_count)} END"""


def levenshtein_bounds_met(left: str, right: str, bounds: Sequence[int]) -> str:
    """Count how many of the ``bounds`` the edit distance of two non-null strings does not exceed.

    The distance is computed once and exits early (with -1) past the largest bound, so long strings take linear time.
    """
    max_distance = max(bounds)
    met_by_distance = [
        sum(distance <= bound for bound in bounds)
        for distance in range(max_distance + 1)
    ]
    return f"{array([0, *met_by_distance])}[levenshtein({left}, {right}, {max_distance}) + 1]"


def _bonus_rate(left: str, right: str) -> str:
    mismatch_cases = " ".join(
        f"WHEN left({left}, {prefix_length + 1}) != left({right}, {prefix_length + 1}) THEN {prefix_length}"
        for prefix_length in range(PREFIX_LENGTH)
    )
    return f"CASE {mismatch_cases} ELSE {PREFIX_LENGTH} END * {double(PREFIX_SCALE)}"


def _jaro_winkler_upper_bound(text: str, other: str) -> str:
    """Bound the similarity by assuming every character of ``text`` that occurs in ``other`` matches in order."""
    max_matches = f"least(length({other}), length({text}) - length(translate({text}, {other}, '')))"
    max_jaro = f"({max_matches} * (1 / length({text}) + 1 / length({other})) + 1) / 3"
    return f"(1 - (1 - {_bonus_rate(text, other)}) * (1 - {max_jaro}))"
