"""The two customer tables to link."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from samefolk.functions.sql import text
from samefolk.functions.standard_forms import STANDARDIZERS
from samefolk.operators.frames import (
    add_columns,
    require_columns,
    union_by_name,
    summarize,
)

ID_PREFIXES = {"shop": "SHOP_", "billing": "BILL_"}
CONTACT_FIELDS = ("name", "email", "phone", "address", "zipcode")

# Labels with this marker identify customers who moved, changed their name, or changed everything except their name.
HARD_CASE_MARKER = "CUST_HARD"

# Aggregate expressions for the output of ``Platforms.stacked``.
RECORDS_PER_PLATFORM = {
    "shop_records": "count_if(platform = 'shop')",
    "billing_records": "count_if(platform = 'billing')",
}


def is_hard_case(label_column: str = "true_customer_id") -> str:
    """Return a SQL predicate that tests whether a label marks a hard case. It is false for null labels."""
    return f"coalesce(contains({label_column}, '{HARD_CASE_MARKER}'), false)"


class PlatformSizes(NamedTuple):
    """Record counts per platform."""

    shop: int
    billing: int

    def require_records(self) -> "PlatformSizes":
        """Raise ``ValueError`` if a platform is empty."""
        for platform, size in self._asdict().items():
            if size == 0:
                raise _empty_platform_error(platform)
        return self


class Platforms(NamedTuple):
    """The shop and billing customer records. ``unique_id`` is unique across both."""

    shop: DataFrame
    billing: DataFrame

    @classmethod
    def split(cls, records: DataFrame) -> "Platforms":
        """Split records by ``source_platform``. Any value other than 'shop', including null, is treated as billing."""
        is_shop = "source_platform <=> 'shop'"
        return cls(records.filter(is_shop), records.filter(f"NOT {is_shop}"))

    def each(self, transform: Callable[[DataFrame], DataFrame]) -> "Platforms":
        """Apply the same transformation to both tables."""
        return Platforms(transform(self.shop), transform(self.billing))

    def named(self) -> "Platforms":
        """Add a ``platform`` column to both tables that identifies each record's source."""
        return Platforms(
            *(
                records.selectExpr("*", f"'{name}' AS platform")
                for name, records in self._asdict().items()
            )
        )

    def stacked(self) -> DataFrame:
        """Union both tables, tagging each record with its ``platform``."""
        return union_by_name(*self.named())

    def sizes(self) -> PlatformSizes:
        """Count the records in each table."""
        return PlatformSizes(*summarize(self.stacked(), **RECORDS_PER_PLATFORM).first())

    def require_records(self) -> "Platforms":
        """Raise ``ValueError`` if a platform is empty, without running a full count."""
        for platform, records in self._asdict().items():
            if records.isEmpty():
                raise _empty_platform_error(platform)
        return self

    def without_hard_cases(self) -> "Platforms":
        """Return the base dataset, excluding records labelled as hard cases."""
        return self.each(lambda records: records.filter(f"NOT {is_hard_case()}"))

    def only_hard_cases(self) -> "Platforms":
        """Return only the records labelled as hard cases."""
        return self.each(lambda records: records.filter(is_hard_case()))

    def without_fillers(self, placeholders: Mapping[str, Sequence[str]]) -> "Platforms":
        """Apply ``nullify_placeholders`` to both tables."""
        return self.each(lambda records: nullify_placeholders(records, placeholders))


def nullify_placeholders(
    records: DataFrame, placeholders: Mapping[str, Sequence[str | Column]]
) -> DataFrame:
    """Replace placeholder values with null, since they do not identify a customer."""
    require_columns(records, placeholders, "the records that the filler values are for")
    cleaned_columns = {
        name: F.when(~F.col(name).isin(list(values)), F.col(name))
        for name, values in placeholders.items()
    }
    return records.withColumns(cleaned_columns) if cleaned_columns else records


def standardize(
    records: DataFrame, placeholders: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Standardize the contact fields and nullify placeholders, regardless of their original formatting."""
    standardized_records = add_columns(
        records,
        **{field: standardizer(field) for field, standardizer in STANDARDIZERS.items()},
    )
    standardized_placeholders = {
        field: [F.expr(STANDARDIZERS[field](text(value))) for value in values]
        for field, values in placeholders.items()
    }
    return nullify_placeholders(standardized_records, standardized_placeholders)


def _empty_platform_error(platform: str) -> ValueError:
    return ValueError(
        f"The {platform} platform is empty; linking needs records on both platforms."
    )
