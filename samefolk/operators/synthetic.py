"""Generate labelled synthetic data from ground truth identities to evaluate the matcher."""

from fractions import Fraction

from pyspark.sql import DataFrame

from samefolk.functions.draws import random_int_below, random_fraction, random_choice
from samefolk.functions.invented import generate_fake_details
from samefolk.functions.sql import double, inline, text
from samefolk.functions.text import local_part
from samefolk.functions.variants import VARIANT_GENERATORS, OTHER_DOMAIN
from samefolk.operators.frames import add_columns, keep_last, union_by_name, summarize
from samefolk.operators.platforms import (
    CONTACT_FIELDS,
    HARD_CASE_MARKER,
    ID_PREFIXES,
    Platforms,
    is_hard_case,
)
from samefolk.operators.ranking import number_rows

# Probability of adding noise to a name or phone at each intensity, and the multiplier for each field.
NOISE_INTENSITIES = {"low": 0.3, "medium": 0.6, "high": 0.8}
RELATIVE_NOISE = {"name": 1.0, "email": 0.5, "phone": 1.0, "address": 0.6}

# Ranges of the generated order counts and dollar amounts, for ordinary records and for hard cases.
ORDINARY_RANGES = {
    "order_count": (1, 15),
    "total_spent": (50, 2_000),
    "lifetime_value": (100, 5_000),
}
HARD_CASE_RANGES = {
    "order_count": (1, 10),
    "total_spent": (100, 1_000),
    "lifetime_value": (200, 2_000),
}

# Cumulative percentage cutoffs for hard case scenarios A and B; the remainder is scenario C.
SCENARIO_UPPER_BOUNDS = {"A": 60, "B": 85}

# Fields that differ between the two records of a hard case, by scenario.
SCENARIO_CHANGES = {
    "A": ("email", "phone", "address", "zipcode"),
    "B": ("name", "email"),
    "C": ("email", "phone", "address", "zipcode"),
}

_CANONICAL_COLUMNS = [f"canonical_{field}" for field in CONTACT_FIELDS]


def generate_field_variants(ground_truth: DataFrame, field: str) -> DataFrame:
    """Return one row per identity, canonical value of ``field`` and ``variant`` of that value."""
    column = f"canonical_{field}"
    variant_exprs = VARIANT_GENERATORS[field](column)
    values = (
        ground_truth.select("true_customer_id", column)
        .filter(f"{variant_exprs['same']} IS NOT NULL")
        .distinct()
    )
    variants = inline(
        {"variant": f"'{name}'", "variant_text": expr}
        for name, expr in variant_exprs.items()
    )
    return values.selectExpr("*", variants)


def generate_noisy_records(
    ground_truth: DataFrame, overlap: float, intensity: float, seed: int
) -> DataFrame:
    """Generate noisy records for both platforms, with the fraction ``overlap`` of identities appearing on both.

    ``<field>_variant`` holds the sampled variant, or null if no noise was applied to the field.
    """
    if not (0 <= overlap <= 1 and 0 <= intensity <= 1):
        raise ValueError(
            f"Overlap and intensity must lie from 0 to 1, got {overlap} and {intensity}."
        )
    identities = keep_last(ground_truth, ["true_customer_id"], _CANONICAL_COLUMNS)
    numbered, total = number_rows(identities, ["true_customer_id"], "position")
    overlap_count = int(total * Fraction(str(overlap)))
    shop_only_count = (total - overlap_count) // 2
    platforms_expr = f"""
        CASE WHEN position < {overlap_count} THEN array('shop', 'billing')
             WHEN position < {overlap_count + shop_only_count} THEN array('shop')
             ELSE array('billing') END"""
    records = numbered.selectExpr(
        "*",
        f"IF(position < {overlap_count + shop_only_count}, position, position - {shop_only_count}) AS record_no",
        f"explode({platforms_expr}) AS source_platform",
    )

    seed_args = (seed, "source_platform", "true_customer_id")
    variants = {}
    field_exprs = {"zipcode": "canonical_zipcode"}
    for field, relative_noise in RELATIVE_NOISE.items():
        variant_exprs = VARIANT_GENERATORS[field](f"canonical_{field}")
        has_noise = f"{random_fraction(*seed_args, text(field))} < {double(intensity * relative_noise)}"
        sampled_variant = random_choice(
            variant_exprs, *seed_args, text(f"{field} variant")
        )
        variants[f"{field}_variant"] = f"IF({has_noise}, {sampled_variant}, NULL)"
        when_clauses = " ".join(
            f"WHEN '{name}' THEN {expr}" for name, expr in variant_exprs.items()
        )
        field_exprs[field] = (
            f"coalesce(CASE {field}_variant {when_clauses} END, canonical_{field})"
        )
    return _with_account_columns(
        add_columns(add_columns(records, **variants), **field_exprs),
        ORDINARY_RANGES,
        seed,
    )


def generate_hard_case_pairs(
    ground_truth: DataFrame, platforms: Platforms, seed: int, limit: int | None = None
) -> DataFrame:
    """Generate a canonical shop record and a billing record with changed contact details for each identity.

    Identities with null fields and existing hard cases are skipped. New ids continue from the highest id in
    ``platforms``. ``limit`` caps the number of identities used.
    """
    eligible = ground_truth.dropna().filter(f"NOT {is_hard_case()}").distinct()
    numbered, total = number_rows(
        eligible, ["true_customer_id", *_CANONICAL_COLUMNS], "position"
    )
    total = total if limit is None else min(total, limit)
    when_clauses = " ".join(
        f"WHEN 100 * position < {bound * total} THEN '{name}'"
        for name, bound in SCENARIO_UPPER_BOUNDS.items()
    )
    id_number = "try_cast(regexp_extract(unique_id, '[0-9]+$', 0) AS DECIMAL(30,0))"
    next_id = (
        summarize(platforms.stacked(), number=f"coalesce(max({id_number}) + 1, 0)")
        .first()
        .number
    )
    cases = numbered.filter(f"position < {total}").selectExpr(
        f"'{HARD_CASE_MARKER}_X' || position AS true_customer_id",
        f"{next_id}BD + position AS record_no",
        f"CASE {when_clauses} ELSE 'C' END AS scenario",
        *_CANONICAL_COLUMNS,
    )
    changed_cases = add_columns(cases, **_build_changed_field_expressions(seed))
    records = changed_cases.selectExpr(
        "*", "explode(array('shop', 'billing')) AS source_platform"
    )

    field_exprs = {}
    for field in CONTACT_FIELDS:
        change_scenarios = ", ".join(
            text(name) for name, fields in SCENARIO_CHANGES.items() if field in fields
        )
        field_exprs[field] = f"""
            CASE WHEN source_platform = 'shop' OR scenario NOT IN ({change_scenarios}) THEN canonical_{field}
                 WHEN {field} = canonical_{field} THEN canonical_{field} || '2'
                 ELSE {field} END"""
    return _with_account_columns(
        add_columns(records, **field_exprs), HARD_CASE_RANGES, seed
    )


def append_hard_cases(
    platforms: Platforms, ground_truth: DataFrame, cases: DataFrame
) -> tuple[Platforms, DataFrame]:
    """Append ``generate_hard_case_pairs`` output to both platforms, and its shop records to the ground truth."""
    new_records = Platforms.split(cases)
    combined = Platforms(
        *(
            union_by_name(old, new.select(*old.columns))
            for old, new in zip(platforms, new_records)
        )
    )
    return combined, union_by_name(
        ground_truth, new_records.shop.select(*ground_truth.columns)
    )


def _build_changed_field_expressions(seed: int) -> dict[str, str]:
    """Build SQL expressions for new contact details, sampled per customer to avoid skewing a single block."""
    fake_details = generate_fake_details(seed, "true_customer_id")
    return {
        "name": f"substring_index(canonical_name, ' ', 1) || ' ' || {fake_details['surname']}",
        "email": f"IF(scenario = 'A', {local_part('canonical_email')}, {fake_details['mailbox']}) || '@{OTHER_DOMAIN}'",
        **{field: fake_details[field] for field in ("phone", "address", "zipcode")},
    }


def _with_account_columns(
    records: DataFrame, ranges: dict[str, tuple[int, int]], seed: int
) -> DataFrame:
    """Add ids and the account columns of both platforms; each platform's table keeps only its own columns."""

    def random_between(low: int, high: int, salt: str) -> str:
        return f"({low} + {random_int_below(high - low + 1, seed, 'source_platform', 'true_customer_id', text(salt))})"

    def random_amount(column: str) -> str:
        low, high = ranges[column]
        return f"CAST({random_between(100 * low, 100 * high, column)} * 0.01 AS DECIMAL(18,2))"

    prefix_clauses = " ".join(
        f"WHEN '{platform}' THEN '{prefix}'" for platform, prefix in ID_PREFIXES.items()
    )
    return add_columns(
        records,
        unique_id=f"CASE source_platform {prefix_clauses} END || record_no",
        source_customer_id=f"source_platform || '-' || {random_between(1_000, 9_999, 'account')}",
        order_count=f"int({random_between(*ranges['order_count'], 'orders')})",
        total_spent=random_amount("total_spent"),
        subscription_active=f"{random_between(0, 1, 'subscription')} = 1",
        lifetime_value=random_amount("lifetime_value"),
    )
