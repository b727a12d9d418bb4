"""Brute-force reference implementations that follow each algorithm's definition directly."""

from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from math import prod
from os.path import commonprefix
from statistics import fmean

TOP_LEVELS = {"email": 3, "name": 3, "phone": 3, "address": 3, "zipcode": 1}
DISTANCE_BOUNDS = {"email": (1, 2), "phone": (2, 5), "address": (5, 10), "zipcode": ()}


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[j - 1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def jaro_winkler(left: str, right: str) -> float:
    match_window = max(max(len(left), len(right)) // 2 - 1, 0)
    matches = []
    for i, left_char in enumerate(left):
        candidates = [
            j
            for j, right_char in enumerate(right)
            if right_char == left_char
            and abs(i - j) <= match_window
            and j not in matches
        ]
        matches += candidates[:1]
    if not matches:
        return 0.0
    transpositions = (
        sum(right[a] != right[b] for a, b in zip(matches, sorted(matches))) // 2
    )
    jaro = (
        len(matches) / len(left)
        + len(matches) / len(right)
        + (len(matches) - transpositions) / len(matches)
    ) / 3
    prefix_length = len(commonprefix([left[:4], right[:4]]))
    return jaro + 0.1 * prefix_length * (1 - jaro) if round(jaro, 9) > 0.7 else jaro


def connected_components(edges: Iterable[tuple[str, str]]) -> list[set[str]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component = frontier = {unvisited.pop()}
        while frontier:
            frontier = set().union(*(neighbours[node] for node in frontier)) - component
            component = component | frontier
        unvisited -= component
        components.append(component)
    return components


def isotonic_fit(points: list[tuple[float, bool]]) -> dict[float, float]:
    """Fit isotonic regression with the max-min formula: max over start <= x of min over end >= x of the mean."""
    scores = sorted({score for score, _ in points})

    def mean(start: float, end: float) -> float:
        outcomes = [outcome for score, outcome in points if start <= score <= end]
        return sum(outcomes) / len(outcomes)

    return {
        x: max(min(mean(start, end) for end in scores[i:]) for start in scores[: i + 1])
        for i, x in enumerate(scores)
    }


def expectation_maximisation(
    pairs: list[dict[str, int]], u: dict[tuple[str, int], float]
) -> tuple[dict, float, int]:
    """Run EM over individual pairs and return the m probabilities, match rate and iteration count.

    Each pair maps column names to comparison levels.
    """
    max_levels = {column: TOP_LEVELS[column] for column in pairs[0]}
    m = {
        (c, gamma): 0.95 if gamma == max_level else 0.05 / max_level
        for c, max_level in max_levels.items()
        for gamma in range(max_level + 1)
    }
    match_rate, iterations, max_delta = 0.5, 0, 1.0
    while max_delta >= 0.0001 and iterations < 25:
        weights = []
        for pair in pairs:
            p_match, p_non_match = match_rate, 1 - match_rate
            for level in pair.items() & u.keys():
                p_match = p_match * m[level]
                p_non_match = p_non_match * u[level]
            weights.append(p_match / (p_match + p_non_match))
        new_m = {}
        for column, gamma in m:
            non_null_weight = sum(
                weight for weight, pair in zip(weights, pairs) if pair[column] >= 0
            )
            level_weight = sum(
                weight for weight, pair in zip(weights, pairs) if pair[column] == gamma
            )
            new_m[column, gamma] = (
                level_weight / non_null_weight if non_null_weight else m[column, gamma]
            )
        new_match_rate = sum(weights) / len(weights)
        max_delta = max(
            abs(new_match_rate - match_rate),
            *(abs(new_m[level] - m[level]) for level in m)
        )
        m, match_rate, iterations = new_m, new_match_rate, iterations + 1
    return m, match_rate, iterations


@cache
def agreement(column: str, left: str | None, right: str | None) -> int:
    if left is None or right is None:
        return -1
    if left == right:
        return TOP_LEVELS[column]
    if column == "name":
        return sum(
            round(jaro_winkler(left, right), 9) >= threshold for threshold in (0.9, 0.8)
        )
    distance = levenshtein(left, right)
    return sum(distance <= threshold for threshold in DISTANCE_BOUNDS[column])


def train_and_score(
    shop: list[dict], billing: list[dict]
) -> tuple[dict, dict, float, dict]:
    """Compute m, u, the prior and each candidate pair's match probability from the full cross join."""
    pairs = [
        (a, b, {c: agreement(c, a[c], b[c]) for c in TOP_LEVELS})
        for a in shop
        for b in billing
    ]
    u = {}
    for column, max_level in TOP_LEVELS.items():
        observed_levels = [
            levels[column] for *_, levels in pairs if levels[column] >= 0
        ]
        u |= {
            (column, gamma): observed_levels.count(gamma) / len(observed_levels) or 5e-7
            for gamma in range(max_level + 1)
        }
    prior = (
        sum(levels["email"] == 3 or levels["zipcode"] == 1 for *_, levels in pairs)
        / 0.7
        / len(pairs)
    )

    m_estimates = defaultdict(list)
    for blocking_column in ("email", "zipcode"):
        blocked_pairs = (
            levels
            for *_, levels in pairs
            if levels[blocking_column] == TOP_LEVELS[blocking_column]
        )
        training_pairs = [
            {
                column: gamma
                for column, gamma in levels.items()
                if column != blocking_column
            }
            for levels in blocked_pairs
        ]
        for key, estimate in expectation_maximisation(training_pairs, u)[0].items():
            m_estimates[key].append(estimate)
    m = {key: max(fmean(estimates), 1e-6) for key, estimates in m_estimates.items()}

    emails = [
        record["email"] for record in shop + billing if record["email"] is not None
    ]
    probabilities = {}
    for a, b, levels in pairs:
        same_email_prefix = levels["email"] >= 0 and a["email"][:6] == b["email"][:6]
        if same_email_prefix or levels["phone"] == 3 or levels["zipcode"] == 1:
            tf_adjusted_u = u | {("email", 3): emails.count(a["email"]) / len(emails)}
            odds = (
                prior
                / (1 - prior)
                * prod(
                    m[key] / tf_adjusted_u[key] for key in levels.items() if key in m
                )
            )
            probabilities[a["unique_id"], b["unique_id"]] = odds / (1 + odds)
    return m, u, prior, probabilities
