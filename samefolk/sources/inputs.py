"""Read tables from a data directory using their declared schemas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from samefolk.functions.sql import text
from samefolk.operators.comparison import Comparison
from samefolk.operators.frames import require_columns, union_by_name
from samefolk.operators.model import LinkageModel
from samefolk.operators.platforms import Platforms
from samefolk.session import background
from samefolk.sources import schemas
from samefolk.sources.files import exists
from samefolk.sources.formats import (
    fingerprint_files,
    read_csv,
    read_lines,
    with_file_position,
)
from samefolk.sources.schemas import TableSchema
from samefolk.sources.versions import get_current_version

MONEY_COLUMNS = ("total_spent", "lifetime_value")


class DataFolder:
    """A directory of tables stored as ``<name>.parquet`` or ``<name>.csv``, each a file or a directory of files.

    A job's output directory is also a valid input. Its latest complete version is resolved once, at construction, so
    tables read through one ``DataFolder`` always come from the same run.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = get_current_version(spark, path) or str(path)

    def has(self, table: TableSchema) -> bool:
        """Return whether the table exists in this directory."""
        return self._find(table) is not None

    def read(self, table: TableSchema, needs: Sequence[str] = ()) -> DataFrame:
        """Read the table and cast it to its declared schema. ``needs`` lists optional columns to treat as required.

        Raises ``FileNotFoundError`` if the table is missing, and ``ValueError`` if required columns are missing. A
        string that cannot be cast fails the job that uses the column, with an error naming the file, column and value.
        """
        path = self._find(table)
        if path is None:
            raise FileNotFoundError(
                f"There is no {table.name}.parquet or {table.name}.csv in {self.path}."
            )
        df = (
            read_csv(self.spark, path, with_place=True)
            if path.endswith(".csv")
            else self.spark.read.parquet(path)
        )
        require_columns(
            df,
            [*table.required, *(column for column in needs if column in table.columns)],
            path,
        )
        if [(name, sql_type.upper()) for name, sql_type in df.dtypes] == list(
            table.columns.items()
        ):
            return df

        source_exprs = {column: column for column in df.columns}
        if table.position_id and table.position_id not in source_exprs:
            df = with_file_position(df, "_position")
            source_exprs[table.position_id] = f"'{table.id_prefix}' || _position"
        string_columns = {name for name, sql_type in df.dtypes if sql_type == "string"}
        select_exprs = []
        for name, sql_type in table.columns.items():
            needs_parsing = name in string_columns and sql_type != "STRING"
            expr = (
                _strict_cast_sql(name, sql_type, path)
                if needs_parsing
                else source_exprs.get(name, "NULL")
            )
            select_exprs.append(f"CAST({expr} AS {sql_type}) AS {name}")
        return df.selectExpr(*select_exprs)

    def read_each(
        self, *tables: TableSchema, needs: Sequence[str] = ()
    ) -> list[DataFrame]:
        """Call ``read`` on several tables, listing and validating their files concurrently."""
        with background(self.spark) as submit:
            futures = [submit(self.read, table, needs) for table in tables]
        return [future.result() for future in futures]

    def stamp(self, *tables: TableSchema) -> int | None:
        """Return the ``fingerprint_files`` hash of these tables' files."""
        return fingerprint_files(self.spark, [self._find(table) for table in tables])

    def stream(
        self, table: TableSchema, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's Parquet files as a stream, in arrival order."""
        if not exists(self.spark, f"{self.path}/{table.name}.parquet"):
            raise FileNotFoundError(
                f"There is no {table.name}.parquet in {self.path} to stream from."
            )
        reader = self.spark.readStream.schema(table.ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source requires a plain path to be a directory; a glob can also match a single file.
        return reader.parquet(f"{self.path}/{{{table.name}.parquet}}")

    def platforms(
        self, include_hard_cases: bool = True, needs: Sequence[str] = ()
    ) -> Platforms:
        """Read the shop and billing customer tables."""
        customers = Platforms(*self.read_each(*schemas.CUSTOMER_TABLES, needs=needs))
        return customers if include_hard_cases else customers.without_hard_cases()

    def match_files(self, needs: Sequence[str] = ()) -> DataFrame:
        """Union the auto-merge file with the review file, if present, tagging each row with ``source_file``."""
        tables = {"auto": schemas.AUTO_MATCHES}
        if self.has(schemas.REVIEW_MATCHES):
            tables["review"] = schemas.REVIEW_MATCHES
        named_dfs = zip(tables, self.read_each(*tables.values(), needs=needs))
        return union_by_name(
            *(df.selectExpr("*", f"'{name}' AS source_file") for name, df in named_dfs)
        )

    def export_lines(self) -> DataFrame:
        """Read raw lines from the CSV files in the ``exports`` subdirectory, falling back to the export lines table."""
        exports_dir = f"{self.path}/exports"
        return (
            read_lines(self.spark, exports_dir)
            if exists(self.spark, exports_dir)
            else self.read(schemas.EXPORT_LINES)
        )

    def model(self, comparisons: Sequence[Comparison]) -> LinkageModel:
        """Load the saved linkage model's parameters for the given comparisons."""
        if not self.has(schemas.MODEL_LEVELS):
            raise FileNotFoundError(
                f"There is no stored model in {self.path}; run train_linkage_model first."
            )
        return LinkageModel.from_table(self.read(schemas.MODEL_LEVELS), comparisons)

    def _find(self, table: TableSchema) -> str | None:
        paths = (f"{self.path}/{table.name}.{suffix}" for suffix in ("parquet", "csv"))
        return next((path for path in paths if exists(self.spark, path)), None)


def _strict_cast_sql(column: str, sql_type: str, path: str) -> str:
    error_prefix = text(f"Column {column} of {path} must be {sql_type}, but holds: ")
    fallback_expr = (
        f"IF(trim({column}) != '', raise_error({error_prefix} || {column}), NULL)"
    )
    return f"coalesce(try_cast({column} AS {sql_type}), {fallback_expr})"
