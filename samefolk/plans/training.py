"""Jobs that train the linkage model or estimate its individual parameters for inspection."""

import logging

from pyspark.sql import DataFrame, SparkSession

from samefolk.functions.sql import double, safe_divide
from samefolk.operators import classifier, training
from samefolk.operators.block_statistics import count_candidates
from samefolk.operators.blocking import block_on
from samefolk.operators.frames import (
    add_columns,
    create_literal_df,
    combine_summaries,
    summarize,
)
from samefolk.operators.linking import PAIR_KEYS
from samefolk.operators.patterns import count_levels, count_patterns_for_rules
from samefolk.operators.platforms import RECORDS_PER_PLATFORM
from samefolk.session import checkpoint
from samefolk.settings import STANDARD_SETTINGS, LinkSettings
from samefolk.sources.inputs import DataFolder
from samefolk.sources.outputs import OutputFolder
from samefolk.sources.schemas import MODEL_LEVELS

logger = logging.getLogger(__name__)


def train_linkage_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: LinkSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Estimate m, u and the prior without labels, and save the model for other jobs to load via ``model_dir``."""
    platforms = (
        DataFolder(spark, data_dir).platforms().without_fillers(settings.filler_values)
    )
    model = training.train_model(platforms, settings)
    with OutputFolder(spark, output_dir, "train_linkage_model").publish() as output:
        output.table(MODEL_LEVELS.name, model.to_table(spark))
    return output.stored(MODEL_LEVELS.name)


def estimate_u(
    spark: SparkSession, data_dir: str, *, settings: LinkSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Estimate the u probability (chance agreement) of each comparison level from random cross-platform pairs."""
    platforms = (
        DataFolder(spark, data_dir).platforms().without_fillers(settings.filler_values)
    )
    u = training.chance_agreement(platforms, platforms.sizes(), settings)
    rows = [(*level, probability) for level, probability in u.items()]
    return create_literal_df(spark, rows, "comparison STRING, gamma INT, u DOUBLE")


def estimate_prior(
    spark: SparkSession, data_dir: str, *, settings: LinkSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Estimate the prior probability that a random shop/billing pair matches. Warns if the fallback is used."""
    platforms = (
        DataFolder(spark, data_dir).platforms().without_fillers(settings.filler_values)
    )
    total_df = summarize(
        platforms.stacked(), possible_pairs=" * ".join(RECORDS_PER_PLATFORM.values())
    )
    counts_df = checkpoint(
        combine_summaries(
            count_candidates(platforms, training.get_training_rules(settings)), total_df
        )
    )
    return add_columns(
        counts_df,
        prior=double(
            training.compute_match_prior(*counts_df.first(), settings.training_recall)
        ),
    )


def em_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    settings: LinkSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Return the m estimates of each EM training session, using u from the saved model."""
    u = DataFolder(spark, model_dir or data_dir).model(settings.comparisons).u
    platforms = (
        DataFolder(spark, data_dir).platforms().without_fillers(settings.filler_values)
    )
    rows = [
        (session.training_column, *level, m, session.match_share, session.iterations)
        for session in training.fit_sessions(
            training.collect_training_patterns(platforms, settings), u, settings
        )
        for level, m in session.m.items()
    ]
    schema = "training_rule STRING, comparison STRING, gamma INT, m DOUBLE, match_share DOUBLE, iterations INT"
    return create_literal_df(spark, rows, schema)


def estimate_m_from_labels(
    spark: SparkSession, data_dir: str, *, settings: LinkSettings = STANDARD_SETTINGS
) -> DataFrame:
    """Estimate m for each comparison level from pairs with the same label, to validate the trained values."""
    platforms = (
        DataFolder(spark, data_dir).platforms().without_fillers(settings.filler_values)
    )
    patterns_df = count_patterns_for_rules(
        platforms, [block_on("true_customer_id")], settings.comparisons
    )
    counts_df = count_levels(patterns_df, settings.comparisons)
    return add_columns(
        counts_df, m=safe_divide("pairs", "sum(pairs) OVER (PARTITION BY comparison)")
    )


def supervised_pair_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a matcher on the labelled candidate pairs and score all of them, the unlabelled ones included.

    Stores the fitted model and its precision and recall on customers that were held out of training.
    """
    features_df = checkpoint(
        classifier.build_candidate_features(DataFolder(spark, data_dir).platforms())
    )
    patterns_df = checkpoint(classifier.count_labelled_patterns(features_df))
    model = classifier.fit_classifier(patterns_df)
    with OutputFolder(
        spark, output_dir, "supervised_pair_classifier"
    ).publish() as output:
        output.model("classifier", model)
        metrics = (
            classifier.evaluate_holdout(classifier.classify(patterns_df, model))
            .first()
            .asDict()
        )
        output.json("test_metrics", metrics)
    logger.info("Held-out accuracy: %s", metrics)
    return classifier.classify(features_df, model).select(
        *PAIR_KEYS, "data_split", "match_score", "is_match"
    )
