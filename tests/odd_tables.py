"""Generate a full set of edge-case input tables. All data, including the malformed text, is synthetic.

The value pools are small so that records collide in every combination: null with null, blank with blank, and
different Unicode normalization forms. Scores and amounts include exact boundary values.
"""

import json
import random
from decimal import Decimal

from tests.support import timestamp_at

LONG_ADDRESS = "7 Mill Road, " + "left at the well, " * 150

CUSTOMER_FIELD_VALUES = {
    "name": [
        *(
            None,
            "",
            " ",
            "A",
            "martha",
            "marhta",
            "dixon",
            "dicksonx",
            "Ann Dunn",
            "AnnDunn",
            "ann dunn",
            "Dunn Ann",
        ),
        *(
            "Renée Tallis-Moor",
            "Rene\N{COMBINING ACUTE ACCENT}e Tallis-Moor",
            "Renee Tallis-Moor",
        ),
        *(
            "ミラ ホルト",
            "ミラ ホルン",
            "Mira 🙂 Holtmann",
            "Mira 🙃 Holtmann",
            "Mira\tvan  der Holtmann ",
        ),
    ],
    "email": [
        *(
            None,
            None,
            "",
            "a@b",
            "a@c",
            "walkin@till.example",
            "walking@till.example",
            "no-at-sign",
            "two@@x.test",
        ),
        *(
            "ann.dunn@x.test",
            "ann.dunn@y.test",
            "Ann.Dunn@x.test",
            "ann.dunn+shop@x.test",
            "anndunn@x.test",
        ),
        *(
            "éééééé1@x.test",
            "éééééé2@x.test",
            "🙂🙂🙂a@x.test",
            "🙂🙂🙂b@x.test",
            "@x.test",
        ),
    ],
    "phone": [
        *(
            None,
            None,
            "",
            "n/a",
            "000-000-0000",
            "012-345-6789",
            "012-345-6780",
            "(012) 345-6789",
            "0123456789",
        ),
        *("+1-012-345-6789 x12", "345-6789", "9", "٠١٢"),
    ],
    "address": [
        *(
            None,
            "",
            "1 Oak Street",
            "1 Oak St",
            "1 Oak St, Apt 3",
            '2 "Elm" Avenue, Suite 4',
            "2 Elm Ave\\B\nrear",
        ),
        *(
            "St Roadside Apartment Z",
            "3 Église Stz",
            LONG_ADDRESS,
            LONG_ADDRESS + "then up",
        ),
    ],
    "zipcode": [
        None,
        None,
        "",
        "00417",
        "417",
        "01200-3456",
        "01200-3456 ",
        "01200",
        "99999",
    ],
}
LABELS = [
    None,
    None,
    "",
    "cust_1",
    "CUST_1 ",
    "cust_hard_9",
    *(f"CUST_{n}" for n in range(12)),
]
LABELS += [f"CUST_HARD_{n}" for n in range(5)]
AMOUNTS = [
    None,
    *map(Decimal, "-250 0 0 0.01 250 500 500.01 1000 1000 1500 2000 3000 5000".split()),
]
AMOUNTS += [Decimal("9999.99"), Decimal("99999999.99")]
SCORES = [
    0.0,
    0.5,
    0.749999,
    0.75,
    0.8,
    0.82,
    0.85,
    0.9,
    0.949999,
    0.95,
    0.95,
    0.955,
    0.975,
    0.99,
    1.0,
    1.0,
]
HOURS = [0, 0, 11.5, 23.999, 24, 24.001, 47, 48, 72, 300]

HEADER = "true_customer_id,name,email,phone,address,zipcode"
EXPORT_FILES = {
    "shop_b.csv": [
        f"{HEADER},order_count,total_spent,name",
        'C1,Ann Dunn,ann.dunn@x.test,012,"1 Oak St, ""rear"" \\",00417,007,-12.5,ignored',
        'C1,Ann Dunn,ann.dunn@x.test,012,"1 Oak St, ""rear"" \\",00417,007,-12.5,ignored',
        "",
        ' C2 ,5" Bo,"",, ,0120,2147483648,1.234,',
        "C3,Cy,cy@x.test,1,a,z,-1,$5,",
        "C4,Di,di@x.test,2,b,y,1.0,99999999999999999,",
        'C5,"cut off',
        "C6,too,few",
        "C7,too,many,,,,,,,",
        " ",
    ],
    "shop_a.csv": [
        f'total_spent,"source_customer_id",extra,{HEADER}',
        "40.10,0042,x,C3,Cy,cy@x.test,1,a,z",
    ],
    "billing_a.csv": [
        f"{HEADER},subscription_active,lifetime_value",
        'C1,Ann Dunn,ann.dunn@x.test,012,"1 Oak St, rear",00417,True,100',
        "C3,Cy,cy@x.test,1,a,z,true,.5",
        ",ミラ,,,,,False,5.",
    ],
    "billing_miscased.csv": [
        HEADER.replace("email", "Email").replace("address", "Address"),
        "C1,a,b,c,d,e",
    ],
    "billing_only_header.csv": [HEADER],
    "other.csv": [HEADER, "C8,Ed,ed@x.test,3,c,x"],
}

CORRUPT_STATES = [
    '{"total_reco',
    '{"total_records": 5, "hidden_value": 1',
    '{"total_records": 5} x',
    "",
    "[5]",
    "null",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)

    def sample_customer_fields(prefix: str = "") -> dict:
        return {
            prefix + field: rng.choice(pool)
            for field, pool in CUSTOMER_FIELD_VALUES.items()
        }

    def generate_customer(platform: str, unique_id: str, **extra_fields) -> dict:
        label = rng.choice(LABELS)
        return {
            "unique_id": unique_id,
            "source_platform": platform,
            "true_customer_id": label,
            **sample_customer_fields(),
            **extra_fields,
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        rows = rows + rng.choices(rows, k=len(rows) // 4)
        return rng.sample(rows, len(rows))

    shop_ids = [f"SHOP_{n}" for n in range(70)]
    billing_ids = [f"BILL_{n}" for n in range(60)]
    all_ids = [*shop_ids, *billing_ids, "SHOP_404", "BILL_404", "shop_1", ""]
    pairs = [(rng.choice(shop_ids), rng.choice(billing_ids)) for _ in range(55)]
    pairs += [(rng.choice(all_ids), rng.choice(all_ids[-8:])) for _ in range(10)]
    pairs += [("SHOP_1", "SHOP_1"), ("SHOP_9", "SHOP_10"), ("BILL_1", "BILL_2")]

    def sample_pair() -> dict:
        return dict(
            zip(("unique_id_l", "unique_id_r"), rng.sample(rng.choice(pairs), 2))
        )

    def generate_match_rows(num_rows: int) -> list[dict]:
        return [
            {
                "row_id": row_id,
                **sample_pair(),
                "match_probability": rng.choice(SCORES),
                **{
                    f"{field}_{side}": rng.choice(CUSTOMER_FIELD_VALUES[field])
                    for field in ("name", "email")
                    for side in "lr"
                },
            }
            for row_id in rng.sample(range(200), num_rows)
        ]

    def generate_state_json() -> str:
        metrics = {
            "total_records": rng.choice([130, 130, 131, 12.5, "130", None]),
            "duplicates_found": rng.choice([7, True]),
            "unique_customers": rng.choice([100, 101]),
            "hidden_value": rng.choice([10.1, 10.1, 10.3, 2500, "NaN"]),
            "precision": rng.choice([0.9233243967828418, None, 1]),
            "overall_precision": rng.choice([0.875, 0.5]),
        }
        sampled_metrics = dict(rng.sample(sorted(metrics.items()), 5))
        return (
            rng.choice(CORRUPT_STATES)
            if rng.random() < 0.2
            else json.dumps(sampled_metrics, indent=rng.choice([None, 2]))
        )

    level_counts = {"email": 4, "name": 4, "phone": 4, "address": 4, "zipcode": 2}
    return {
        "shop_customers": [
            generate_customer(
                "shop",
                uid,
                order_count=rng.choice([None, 0, 2**31 - 1]),
                total_spent=rng.choice(AMOUNTS),
            )
            for uid in shop_ids
        ],
        "billing_customers": [
            generate_customer(
                "billing",
                uid,
                subscription_active=rng.choice([None, True, False]),
                lifetime_value=rng.choice(AMOUNTS),
            )
            for uid in billing_ids
        ],
        "ground_truth": add_duplicates(
            [
                {
                    "true_customer_id": rng.choice([*LABELS[4:], "CUST_99"]),
                    **sample_customer_fields("canonical_"),
                }
                for _ in range(40)
            ]
        ),
        "auto_matches": generate_match_rows(60),
        "review_matches": generate_match_rows(70),
        "review_decisions": add_duplicates(
            [
                {
                    "decision_id": decision_id,
                    **sample_pair(),
                    "analyst": rng.choice([None, "unknown", "kim", "Kim"]),
                    "decision": rng.choice(
                        ["accept", "accept", "reject", "unsure", "Accept", None]
                    ),
                    "decided_at": timestamp_at(rng.choice(HOURS)),
                }
                for decision_id in range(90)
            ]
        ),
        "customer_feed": add_duplicates(
            [
                {
                    "event_id": event_id,
                    "changed_at": timestamp_at(rng.choice(HOURS)),
                    "change_type": rng.choice(
                        ["upsert", "upsert", "upsert", "delete", "DELETE"]
                    ),
                    "unique_id": rng.choice(all_ids[50:90] + all_ids[-4:]),
                    "source_platform": rng.choice(
                        ["shop", "shop", "billing", "billing", "Shop"]
                    ),
                    **sample_customer_fields(),
                    "amount": rng.choice(AMOUNTS),
                }
                for event_id in range(110)
            ]
        ),
        "export_lines": [
            {
                "file_name": "shop_headless.csv",
                "line_no": 1,
                "line_text": "C9,Fay,fay@x.test,4,d,w",
            },
            *(
                {"file_name": name, "line_no": line_no, "line_text": line}
                for name, lines in EXPORT_FILES.items()
                for line_no, line in reversed(list(enumerate(lines)))
            ),
        ],
        "model_levels": [
            {
                "comparison": column,
                "gamma": gamma,
                "m": rng.uniform(0.1, 0.6),
                "u": rng.uniform(0.5, 1) / 12**gamma,
            }
            for column, count in level_counts.items()
            for gamma in range(count)
            if (column, gamma) != ("phone", 1)
        ],
        "saved_states": [
            {
                "state_id": state_id,
                "state_kind": rng.choice(["kpi", "kpi", "kpi", "validation", "KPI"]),
                "saved_at": timestamp_at(rng.choice(HOURS)),
                "state_json": generate_state_json(),
            }
            for state_id in range(60)
        ],
    }
