"""Explicit schemas for the input tables. Types are never inferred, so zipcodes and phone numbers stay strings."""

from collections.abc import Mapping
from dataclasses import dataclass

from samefolk.operators.platforms import CONTACT_FIELDS, ID_PREFIXES

MONEY = "DECIMAL(18,2)"


@dataclass(frozen=True)
class TableSchema:
    """A table's name and schema. Columns in ``optional`` are read as null when missing from a file.

    ``position_id`` names an optional ID column. When missing, it is generated from ``id_prefix`` followed by the
    row's position in the file.
    """

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    position_id: str | None = None
    id_prefix: str = ""

    @property
    def required(self) -> list[str]:
        """The columns that every file of this table must have."""
        return [
            column
            for column in self.columns
            if column not in (*self.optional, self.position_id)
        ]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(
            f"{column} {sql_type}" for column, sql_type in self.columns.items()
        )


def _string_columns(*columns: str) -> dict[str, str]:
    return dict.fromkeys(columns, "STRING")


LINKAGE_COLUMNS = (
    "unique_id",
    "source_platform",
    "source_customer_id",
    *CONTACT_FIELDS,
    "true_customer_id",
)


def _build_customer_schema(platform: str, **platform_columns: str) -> TableSchema:
    return TableSchema(
        f"{platform}_customers",
        _string_columns(
            "unique_id",
            "source_platform",
            "source_customer_id",
            "true_customer_id",
            *CONTACT_FIELDS,
        )
        | platform_columns,
        optional=("source_platform", "source_customer_id", *platform_columns),
        position_id="unique_id",
        id_prefix=ID_PREFIXES[platform],
    )


def _build_match_schema(name: str) -> TableSchema:
    contact_columns = _string_columns(
        "name_l", "name_r", "email_l", "email_r", "phone_l", "phone_r"
    )
    return TableSchema(
        name,
        {
            "row_id": "BIGINT",
            **_string_columns("unique_id_l", "unique_id_r"),
            "match_probability": "DOUBLE",
            **contact_columns,
        },
        optional=("name_r", "email_r", "phone_l", "phone_r"),
        position_id="row_id",
    )


SHOP_CUSTOMERS = _build_customer_schema("shop", order_count="INT", total_spent=MONEY)
BILLING_CUSTOMERS = _build_customer_schema(
    "billing", subscription_active="BOOLEAN", lifetime_value=MONEY
)
CUSTOMER_TABLES = (SHOP_CUSTOMERS, BILLING_CUSTOMERS)

AUTO_MATCHES = _build_match_schema("auto_matches")
REVIEW_MATCHES = _build_match_schema("review_matches")

GROUND_TRUTH = TableSchema(
    "ground_truth",
    _string_columns(
        "true_customer_id", *(f"canonical_{name}" for name in CONTACT_FIELDS)
    ),
)

REVIEW_DECISIONS = TableSchema(
    "review_decisions",
    {
        "decision_id": "BIGINT",
        **_string_columns("unique_id_l", "unique_id_r", "analyst", "decision"),
        "decided_at": "TIMESTAMP",
    },
)

CUSTOMER_FEED = TableSchema(
    "customer_feed",
    {
        "event_id": "BIGINT",
        "changed_at": "TIMESTAMP",
        **_string_columns(
            "change_type", "unique_id", "source_platform", *CONTACT_FIELDS
        ),
        "amount": MONEY,
    },
)

EXPORT_LINES = TableSchema(
    "export_lines", {"file_name": "STRING", "line_no": "BIGINT", "line_text": "STRING"}
)

MODEL_LEVELS = TableSchema(
    "model_levels",
    {
        "comparison": "STRING",
        "gamma": "INT",
        "m": "DOUBLE",
        "u": "DOUBLE",
        "prior": "DOUBLE",
    },
    optional=("prior",),
)

SAVED_STATES = TableSchema(
    "saved_states",
    {
        "state_id": "BIGINT",
        "state_kind": "STRING",
        "saved_at": "TIMESTAMP",
        "state_json": "STRING",
    },
)
