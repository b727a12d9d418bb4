"""Incremental record linkage over the change feed, with cost proportional to the changes."""

from pyspark.sql import DataFrame

from samefolk.operators import feed
from samefolk.operators.blocking import (
    HIT_BLOCKS,
    build_block_entries,
    hit_blocks,
    get_partner_blocks,
    probe_join,
)
from samefolk.operators.frames import union_by_name, summarize
from samefolk.operators.linking import PAIR_KEYS, link
from samefolk.operators.model import LinkageModel
from samefolk.operators.platforms import Platforms
from samefolk.session import background, checkpoint
from samefolk.settings import LinkSettings, Thresholds
from samefolk.sources.files import exists
from samefolk.sources.outputs import OutputFolder
from samefolk.sources.versions import get_current_version

_LINK_COLUMNS = [*PAIR_KEYS, "match_probability", "tier"]
_BATCH_TABLES = ("before", "after", "terms")
_BLOCKS_SCHEMA = "block BIGINT, unique_id STRING"
_TERMS_SCHEMA = "term STRING, holders BIGINT"


class LinkageStore:
    """State tables in a job's output folder, used to link a batch of changes without a full scan.

    records: current records. blocks: record ids by blocking key. terms: record count per email.
    levels: agreement levels of the candidate pairs affected by the feed. links: matched pairs.

    Each batch is first staged atomically under ``pending``. Merging it into the tables is idempotent, so the next run
    completes an interrupted one. The tables are only valid for the ``settings`` they were initialized with.
    """

    def __init__(
        self,
        folder: OutputFolder,
        model: LinkageModel,
        settings: LinkSettings,
        thresholds: Thresholds,
    ) -> None:
        self._spark = folder.spark
        self._model = model
        self._settings = settings
        self._thresholds = thresholds
        self._records = folder.keyed_table(
            "records", "unique_id", found_by=["unique_id"]
        )
        self._blocks = folder.keyed_table(
            "blocks", "block", "unique_id", schema=_BLOCKS_SCHEMA, found_by=["block"]
        )
        self._terms = folder.keyed_table(
            "terms", "term", schema=_TERMS_SCHEMA, found_by=["term"]
        )
        self._levels = folder.keyed_table(
            "levels", *PAIR_KEYS, schema=feed.levels_schema(settings.comparisons)
        )
        self._links = folder.keyed_table("links", *PAIR_KEYS)
        self._pending = OutputFolder(folder.spark, folder.path, "pending")
        self._touched_links: DataFrame | None = None

    def start_from(self, platforms: Platforms) -> None:
        """Initialize any missing state tables by loading and linking the customer tables."""
        records = feed.build_initial_records(platforms)
        initial_data = {
            self._links: link(
                platforms, self._model, self._settings, self._thresholds
            ).select(_LINK_COLUMNS),
            self._records: records,
            self._blocks: self._entries(records),
            self._terms: self._term_counts(records),
        }
        missing_tables = [table for table in initial_data if not table.exists()]
        if not missing_tables:
            return
        record_count = records.count()
        expected_rows = {
            self._records: record_count,
            self._blocks: record_count * len(self._settings.blocking_rules),
            self._terms: record_count
            * sum(
                comparison.term_frequency for comparison in self._settings.comparisons
            ),
        }
        with background(self._spark) as submit:
            for table in missing_tables:
                submit(table.merge, initial_data[table], None, expected_rows.get(table))

    def take_in(self, events: DataFrame) -> None:
        """Apply events that are newer than the stored records. If there are none, no new batch is linked or written."""
        self._finish_pending()
        latest = checkpoint(feed.get_latest_changes(events))
        stored = checkpoint(self._records.rows_for(latest))
        after = checkpoint(feed.drop_stale_changes(latest, stored))
        if after.isEmpty():
            return
        before = checkpoint(
            stored.join(after.select("unique_id"), "unique_id", "left_semi")
        )
        decrements = self._term_counts(before).selectExpr("term", "-holders AS holders")
        deltas = checkpoint(union_by_name(self._term_counts(after), decrements))
        terms = summarize(
            union_by_name(deltas, self._terms.rows_for(deltas)),
            "term",
            holders="sum(holders)",
        )
        with self._pending.publish() as batch:
            for name, df in zip(_BATCH_TABLES, (before, after, terms)):
                batch.table(name, df)
        self._finish_pending()

    def touched_links(self) -> DataFrame:
        """Return matches involving any record the feed has changed, scored from stored levels and current counts."""
        if self._touched_links is not None:
            return self._touched_links
        return self._matches(self._levels.read(), self._terms.read())

    def _finish_pending(self) -> None:
        batch_dir = get_current_version(self._spark, self._pending.path)
        if batch_dir is None or not exists(self._spark, f"{batch_dir}/after.parquet"):
            return
        before, after, terms = (
            self._spark.read.parquet(f"{batch_dir}/{name}.parquet")
            for name in _BATCH_TABLES
        )
        rules = self._settings.blocking_rules
        old = self._linkable(before)
        new = self._linkable(after)
        new_entries = checkpoint(self._entries(after))
        old_entries = checkpoint(self._entries(before))
        others = self._others_near(after, union_by_name(new_entries, old_entries))
        old_pairs = probe_join(
            Platforms.split(old),
            Platforms.split(union_by_name(others, old)),
            rules,
            narrowed=True,
        )
        stale_keys = checkpoint(old_pairs.select(*PAIR_KEYS))
        levels = checkpoint(
            feed.compute_candidate_levels(
                new, union_by_name(others, new), self._settings
            )
        )
        # Every pair includes a changed record, so the batch's term counts cover all terms that its pairs share.
        matches = checkpoint(self._matches(levels, terms))
        is_first_batch = not self._levels.exists()
        with background(self._spark) as submit:
            submit(self._records.merge, after)
            submit(self._terms.merge, terms)
            submit(self._blocks.merge, new_entries, old_entries)
            submit(self._levels.merge, levels, stale_keys)
            self._links.merge(matches.select(_LINK_COLUMNS), deletes=stale_keys)
        with self._pending.publish():
            pass
        # Cache only the first batch's matches: after that, earlier pairs need rescoring with the new term counts.
        self._touched_links = matches if is_first_batch else None

    def _others_near(self, changed: DataFrame, entries: DataFrame) -> DataFrame:
        """Return the other records in the ``changed`` records' blocks. Merging the batch does not affect the result.

        ``entries`` holds both the old and new block entries of the changed records.
        """
        block_members = self._blocks.rows_for(get_partner_blocks(entries))
        others = checkpoint(
            hit_blocks(block_members).join(changed, "unique_id", "left_anti")
        )
        return checkpoint(
            feed.get_linkable_records(
                self._records.joined_to(others), self._settings, HIT_BLOCKS
            )
        )

    def _linkable(self, records: DataFrame) -> DataFrame:
        return feed.get_linkable_records(records, self._settings)

    def _entries(self, records: DataFrame) -> DataFrame:
        entries = build_block_entries(
            Platforms.split(self._linkable(records)), self._settings.blocking_rules
        )
        return entries.select("block", "unique_id")

    def _term_counts(self, records: DataFrame) -> DataFrame:
        return feed.count_terms(self._linkable(records), self._settings.comparisons)

    def _matches(self, levels: DataFrame, terms: DataFrame) -> DataFrame:
        matches = feed.score_matches(
            levels, terms, self._model, self._settings.comparisons, self._thresholds
        )
        return matches.select(*_LINK_COLUMNS, "touched")
