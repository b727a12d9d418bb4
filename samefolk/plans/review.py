"""Manual review jobs: the pending queue, analyst decisions and score calibration."""

from pyspark.sql import DataFrame, SparkSession

from samefolk.operators import review
from samefolk.operators.calibration import calibrate
from samefolk.operators.frames import cast_money_to_double
from samefolk.operators.linking import PAIR_KEYS
from samefolk.operators.matches import UNORDERED_PAIR_KEYS
from samefolk.session import checkpoint
from samefolk.settings import STANDARD_SETTINGS, POS_AWARE_SETTINGS, LinkSettings
from samefolk.sources.inputs import MONEY_COLUMNS, DataFolder
from samefolk.sources.outputs import OutputFolder
from samefolk.sources.schemas import AUTO_MATCHES, REVIEW_DECISIONS, REVIEW_MATCHES


def pending_review_queue(
    spark: SparkSession, data_dir: str, *, matches_dir: str | None = None
) -> DataFrame:
    """Return the pairs pending review with their per-field comparisons, ranked by descending value."""
    data = DataFolder(spark, data_dir)
    matches_folder = DataFolder(spark, matches_dir or data_dir)
    platforms = data.platforms(needs=MONEY_COLUMNS)
    return cast_money_to_double(
        review.build_pending_queue(
            matches_folder.read(REVIEW_MATCHES),
            matches_folder.read(AUTO_MATCHES),
            data.read(REVIEW_DECISIONS),
            platforms,
        )
    )


def review_queue_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    matches_dir: str | None = None,
    settings: LinkSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Count queued pairs and analyst decisions by field agreement pattern.

    A pattern that is nearly always accepted, or rejected, can be resolved in bulk instead of pair by pair.
    """
    data = DataFolder(spark, data_dir)
    queue = DataFolder(spark, matches_dir or data_dir).read(REVIEW_MATCHES)
    platforms = data.platforms().without_fillers(settings.filler_values)
    return review.count_verdicts_by_pattern(
        queue, data.read(REVIEW_DECISIONS), platforms, settings.comparisons
    )


def household_aware_links(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: LinkSettings = POS_AWARE_SETTINGS,
) -> DataFrame:
    """Demote auto-merge pairs that match on neither name nor email to review, and republish both tiers.

    Relatives share an address, zipcode and phone, which the model treats as independent evidence. Pass this job's
    output directory to downstream jobs as ``matches_dir``.
    """
    matches = DataFolder(spark, data_dir).match_files(
        needs=[f"{field}_r" for field in review.PERSONAL_FIELDS]
    )
    tiered = checkpoint(review.flag_household_matches(matches, settings))
    with OutputFolder(spark, output_dir, "household_aware_links").publish() as output:
        output.tiers(tiered)
    return tiered.select(*PAIR_KEYS, "match_probability", "tier", "held_back")


def apply_decisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    matches_dir: str | None = None,
) -> DataFrame:
    """Upsert each queued pair's review status from the decision log and return the stored table.

    Only new or changed rows are written, so the job is idempotent. Pairs that are no longer in the queue
    are deleted from the table.
    """
    queue = DataFolder(spark, matches_dir or data_dir).read(REVIEW_MATCHES)
    status = review.review_status(
        queue, DataFolder(spark, data_dir).read(REVIEW_DECISIONS)
    )
    table = OutputFolder(spark, output_dir, "apply_decisions").keyed_table(
        "review_status", *UNORDERED_PAIR_KEYS
    )
    if table.exists():
        status = checkpoint(status)
        existing = table.read()
        table.merge(
            status.subtract(existing),
            deletes=existing.join(status, list(UNORDERED_PAIR_KEYS), "left_anti"),
        )
    else:
        table.merge(status)
    return table.read()


def calibrate_review_scores(
    spark: SparkSession, data_dir: str, *, matches_dir: str | None = None
) -> DataFrame:
    """Calibrate match scores against analyst decisions to estimate a queued pair's acceptance probability."""
    queue = DataFolder(spark, matches_dir or data_dir).read(REVIEW_MATCHES)
    return calibrate(queue, DataFolder(spark, data_dir).read(REVIEW_DECISIONS))
