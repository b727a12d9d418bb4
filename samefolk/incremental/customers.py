"""A persisted record-to-customer mapping, updated incrementally as records and links are added or deleted."""

from pyspark.sql import DataFrame

from samefolk.functions.sql import inline
from samefolk.operators.components import connected_components
from samefolk.operators.frames import add_columns, union_by_name, summarize
from samefolk.operators.joins import lookup_join
from samefolk.session import checkpoint
from samefolk.sources.outputs import OutputFolder

_CUSTOMER_MAP_SCHEMA = "unique_id STRING, customer_id STRING, neighbours BIGINT"
_REASSIGNMENTS_SCHEMA = (
    "unique_id STRING, old_customer_id STRING, new_customer_id STRING"
)


class CustomerMap:
    """The mapping table ``name`` in a job's output folder, with its reassignment history in ``<name>_moves``.

    Each record is stored with a 64-bit digest of its ``neighbours``. Only customers with a changed digest are
    reclustered, and only changed rows are written. Digests are committed atomically with the mapping, after the
    reassignments, so a rerun after a failure at any point gives the same result as a fresh run.
    """

    def __init__(self, folder: OutputFolder, name: str) -> None:
        self._table = folder.keyed_table(name, "unique_id", schema=_CUSTOMER_MAP_SCHEMA)
        self._moves = folder.keyed_table(
            f"{name}_moves",
            "unique_id",
            "old_customer_id",
            schema=_REASSIGNMENTS_SCHEMA,
        )

    def read(self, alias: str = "customer_id") -> DataFrame:
        """Return each record's ``unique_id`` and its customer id, in a column named ``alias``."""
        return self._table.read().selectExpr("unique_id", f"customer_id AS {alias}")

    def start_from(self, other: "CustomerMap") -> None:
        """Initialize this mapping from ``other``, unless it already exists."""
        if not self._table.exists():
            self._table.merge(other._table.read())

    def follow(self, records: DataFrame, links: DataFrame) -> None:
        """Update the mapping to reflect ``records`` (unique_id) and their ``links`` from ``get_valid_links``."""
        current = _add_neighbour_digest(records, links)
        if not self._table.exists():
            self._table.merge(_assign_clusters(current, links))
            return
        stored = self._table.read().toDF(
            "unique_id", "old_customer_id", "old_neighbours"
        )
        joined = checkpoint(current.join(stored, "unique_id", "full"))
        joined = add_columns(joined, old_group="coalesce(old_customer_id, unique_id)")
        relinked = joined.filter("neighbours IS DISTINCT FROM old_neighbours")
        changed = checkpoint(relinked.select("old_group").distinct())
        count = changed.count()
        if not count:
            return

        affected = lookup_join(
            joined,
            changed,
            "old_group",
            how="left_semi",
            spread_by="unique_id",
            table_rows=count,
        )
        # If one endpoint of a link is affected, both are, so joining on id_low is enough.
        affected_ids = affected.selectExpr("unique_id AS id_low")
        affected_links = lookup_join(
            links, affected_ids, "id_low", how="left_semi", spread_by="id_high"
        )
        reclustered = checkpoint(_assign_clusters(affected, checkpoint(affected_links)))
        reassigned = reclustered.filter(
            "old_customer_id IS NOT NULL AND customer_id IS DISTINCT FROM old_customer_id"
        )
        self._moves.merge(
            reassigned.selectExpr(
                "unique_id", "old_customer_id", "customer_id AS new_customer_id"
            )
        )
        changed_rows = reclustered.filter(
            "NOT (customer_id <=> old_customer_id AND neighbours <=> old_neighbours)"
        )
        upserts = changed_rows.filter("customer_id IS NOT NULL").select(
            "unique_id", "customer_id", "neighbours"
        )
        self._table.merge(upserts, deletes=changed_rows.filter("customer_id IS NULL"))


def _add_neighbour_digest(records: DataFrame, links: DataFrame) -> DataFrame:
    edges = [
        {"unique_id": "id_low", "mark": "xxhash64(id_high)"},
        {"unique_id": "id_high", "mark": "xxhash64(id_low)"},
    ]
    neighbour_hashes = (
        links.select("id_low", "id_high").distinct().selectExpr(inline(edges))
    )
    default_hashes = records.selectExpr("unique_id", "0L AS mark")
    return summarize(
        union_by_name(default_hashes, neighbour_hashes),
        "unique_id",
        neighbours="bit_xor(mark)",
    )


def _assign_clusters(records: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``customer_id`` using connected components. It is null for deleted records, which have no digest."""
    joined = lookup_join(
        records,
        connected_components(links).withColumnRenamed("node", "unique_id"),
        "unique_id",
    )
    return add_columns(
        joined, customer_id="IF(neighbours IS NULL, NULL, coalesce(leader, unique_id))"
    ).drop("leader")
