"""Tests for field variants, noisy platform records and hard cases. All identities are synthetic."""

from collections import Counter, defaultdict

import pytest

from samefolk.functions.sql import array
from samefolk.functions.variants import VARIANT_GENERATORS
from samefolk.operators.platforms import CONTACT_FIELDS
from samefolk.plans import synthetic, synthetic_sql
from samefolk.session import configured
from tests.support import (
    evaluate,
    get_published_dir,
    read_records,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["small_data", "odd_data"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    ("field", "value", "expected"),
    [
        (
            "name",
            "Ann  B\tDunn",
            "Ann  B\tDunn|A. B Dunn|AnnBDunn|A B Dunn|A Dunn|Dunn Ann|Ann B D",
        ),
        ("name", " 🙂x", " 🙂x|🙂.|🙂x|🙂x| 🙂x| 🙂x| 🙂x"),
        ("name", " \n", None),
        (
            "email",
            "A.b.c@x.test",
            "A.b.c@x.test|Abc@x.test|A@x.test|A.b.c+shop@x.test|A.b.c@othermail.test",
        ),
        ("email", "a@@x.test", None),
        (
            "phone",
            "012.345.6789",
            "012.345.6789|0123456789|012-345-6789|(012) 345-6789|0123456780|+1-012-345-6789",
        ),
        ("phone", "n/a", "n/a|555|555--|(555) -|556|+1-555--"),
        (
            "address",
            "St Street Suite",
            "St Street Suite|St St Suite|Street Street Suite|St Street Ste|"
            "St Street Suite, Apt 3|St Street Suitf",
        ),
        ("address", None, None),
    ],
)
def test_generates_expected_field_variants(spark, field, value, expected):
    variant_exprs = VARIANT_GENERATORS[field]("value")
    [variants] = evaluate(
        spark, array(variant_exprs.values()), [(value,)], "value STRING"
    )
    assert variants == (
        expected.split("|") if expected else [None] * len(variant_exprs)
    )


def test_noisy_records_follow_platform_split_and_variant_distribution(spark, data_dir):
    identities = defaultdict(list)
    for row in read_records(data_dir, "ground_truth"):
        identities[row["true_customer_id"]].append(
            {field: row[f"canonical_{field}"] for field in CONTACT_FIELDS}
        )
    variants = {
        (field, *row[1:3]): row[3]
        for field in VARIANT_GENERATORS
        for row in collect_sorted_rows(
            run_sql(data_dir, getattr(synthetic_sql, f"{field.upper()}_VARIANTS"))
        )
    }
    labels = sorted(identities)
    overlap_count = 7 * len(labels) // 10
    shop_end = overlap_count + (len(labels) - overlap_count) // 2

    records = [
        row.asDict()
        for row in synthetic.noisy_platform_records(spark, data_dir).collect()
    ]
    for platform, expected in (
        ("shop", labels[:shop_end]),
        ("billing", labels[:overlap_count] + labels[shop_end:]),
    ):
        assert (
            sorted(
                r["true_customer_id"]
                for r in records
                if r["source_platform"] == platform
            )
            == expected
        )
    for record in records:
        assert {field: record[field] for field in CONTACT_FIELDS} in [
            {
                f: variants.get((f, value, record.get(f"{f}_variant")), value)
                for f, value in identity.items()
            }
            for identity in identities[record["true_customer_id"]]
        ]
    for field, noise_rate in {
        "name": 0.6,
        "email": 0.3,
        "phone": 0.6,
        "address": 0.36,
    }.items():
        variant_counts = Counter(record[f"{field}_variant"] for record in records)
        variant_exprs = VARIANT_GENERATORS[field](field)
        for variant, rate in {
            None: 1 - noise_rate,
            **dict.fromkeys(variant_exprs, noise_rate / len(variant_exprs)),
        }.items():
            assert variant_counts[variant] / len(records) == pytest.approx(
                rate, abs=4 * (rate / len(records)) ** 0.5
            )


def test_noise_depends_on_seed_not_partitioning(spark, tiny_data):
    baseline = collect_sorted_rows(synthetic.noisy_platform_records(spark, tiny_data))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            collect_sorted_rows(synthetic.noisy_platform_records(spark, tiny_data))
            == baseline
        )
    assert (
        collect_sorted_rows(synthetic.noisy_platform_records(spark, tiny_data, seed=7))
        != baseline
    )


def test_hard_cases_modify_only_scenario_fields(spark, data_dir, output_dir):
    ground_truth = [
        tuple(row.values()) for row in read_records(data_dir, "ground_truth")
    ]
    eligible = sorted(
        {row for row in ground_truth if None not in row and "CUST_HARD" not in row[0]}
    )
    cases = {
        row[:2]: row
        for row in synthetic.hard_case_records(spark, data_dir, output_dir).collect()
    }

    assert len(cases) == 2 * len(eligible)
    for position, identity in enumerate(eligible):
        shop, billing = (
            cases[f"CUST_HARD_X{position}", platform]
            for platform in ("shop", "billing")
        )
        scenario = (
            "A"
            if 100 * position < 60 * len(eligible)
            else "B" if 100 * position < 85 * len(eligible) else "C"
        )
        assert (
            shop[2:] == (scenario, *identity[1:])
            and billing.scenario == scenario
            and None not in list(billing)
        )
        unchanged_fields = {
            field for field in CONTACT_FIELDS if shop[field] == billing[field]
        }
        assert unchanged_fields == (
            {"phone", "address", "zipcode"} if scenario == "B" else {"name"}
        )
        assert (shop.email.split("@")[0] == billing.email.split("@")[0]) == (
            scenario == "A"
        )
        assert shop.name.split(" ")[0] == billing.name.split(" ")[0]

    published_dir = get_published_dir(spark, output_dir, "hard_case_records")
    assert len(read_records(published_dir, "ground_truth")) == len(ground_truth) + len(
        eligible
    )
    for table in ("shop_customers", "billing_customers"):
        ids = [record["unique_id"] for record in read_records(published_dir, table)]
        assert (
            len(set(ids))
            == len(ids)
            == len(read_records(data_dir, table)) + len(eligible)
        )
