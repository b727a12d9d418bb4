"""Supervised matching using logistic regression on agreement levels.

The unsupervised model assumes fields are independent, so it triple-counts a household's shared phone, address and
zipcode. A model trained on labels learns to discount such correlated fields.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from samefolk.functions.sql import array, double, safe_divide
from samefolk.functions.text import (
    ascii_lower,
    digits,
    local_part,
    split_camel_case,
    strip_formatting,
    words,
)
from samefolk.operators.blocking import block_join
from samefolk.operators.comparison import (
    Comparison,
    gamma_columns,
    add_agreement_levels,
)
from samefolk.operators.frames import add_columns, summarize
from samefolk.operators.linking import PAIR_KEYS
from samefolk.operators.platforms import Platforms
from samefolk.operators.validation import SAME_CUSTOMER
from samefolk.session import checkpoint
from samefolk.settings import STANDARD_COMPARISONS, STANDARD_RULES

# Hold out customers whose true id ends in one of these digits, so no customer is in both the train and test splits.
HOLDOUT_SUFFIXES = ("0", "1", "2")

REGULARIZATION = 1e-4
MAX_ITERATIONS = 30

# Normalized contact fields that are robust to common formatting differences. ``words`` holds the name tokens.
_DERIVED_FIELDS = {
    "mailbox": strip_formatting(f"substring_index({local_part('email')}, '+', 1)"),
    "phone_number": f"right({digits('phone')}, 10)",
    "initials": "array_join(transform(sort_array(words), _word -> left(_word, 1)), '')",
    "name_words": "array_join(sort_array(words), ' ')",
    "first_word": "get(words, 0)",
    "last_word": "try_element_at(words, -1)",
    "street": ascii_lower("substring_index(trim(address), ' ', 2)"),
}

_COMPARISONS = (
    *STANDARD_COMPARISONS,
    Comparison("mailbox", "levenshtein", (2,)),
    Comparison("phone_number", "levenshtein", (1,)),
    *(
        Comparison(field)
        for field in ("initials", "name_words", "first_word", "last_word", "street")
    ),
)

# One-hot features: one indicator per comparison and level. A null value encodes as all zeros.
_INDICATORS = [
    f"double({c.gamma} = {level})" for c in _COMPARISONS for level in c.levels
]


def build_candidate_features(platforms: Platforms) -> DataFrame:
    """Return candidate pairs with agreement levels, ``data_split`` and ``label`` (1 for a match, null if unknown)."""
    candidates = block_join(*platforms.each(_add_derived_fields), STANDARD_RULES)
    return add_agreement_levels(candidates, _COMPARISONS).selectExpr(
        *PAIR_KEYS,
        *gamma_columns(_COMPARISONS),
        f"""CASE WHEN ({SAME_CUSTOMER}) IS NULL THEN 'unlabelled'
                 WHEN right(true_customer_id_l, 1) IN {HOLDOUT_SUFFIXES} THEN 'test'
                 ELSE 'train' END AS data_split""",
        f"double({SAME_CUSTOMER}) AS label",
    )


def count_labelled_patterns(features: DataFrame) -> DataFrame:
    """Count labelled ``pairs`` by split, label and combination of agreement levels.

    Training and evaluation run on this table, whose size is bounded by the level combinations, not the input size.
    """
    labelled = features.filter("label IS NOT NULL")
    return summarize(
        labelled, "data_split", "label", *gamma_columns(_COMPARISONS), pairs="count(*)"
    )


def fit_classifier(patterns: DataFrame) -> LogisticRegressionModel:
    """Fit the model on the training split from ``count_labelled_patterns``. Raise ``ValueError`` if it is empty.

    The patterns are sorted in a single partition so that the summation order, and thus the model, is deterministic.
    """
    train_patterns = patterns.filter("data_split = 'train'")
    if train_patterns.isEmpty():
        raise ValueError(
            "There are no labelled candidate pairs to train a classifier on."
        )
    sorted_patterns = train_patterns.repartition(1).sortWithinPartitions(
        *train_patterns.columns
    )
    examples = sorted_patterns.select(
        "label", "pairs", array_to_vector(F.expr(array(_INDICATORS))).alias("features")
    )
    estimator = LogisticRegression(
        weightCol="pairs", regParam=REGULARIZATION, maxIter=MAX_ITERATIONS
    )
    return estimator.fit(checkpoint(examples))


def classify(features: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``match_score`` and ``is_match``. Coefficients are inlined in the plan to avoid building feature vectors."""
    terms = (
        f"{double(weight)} * {indicator}"
        for weight, indicator in zip(model.coefficients.toArray(), _INDICATORS)
    )
    log_odds = F.lit(model.intercept) + F.expr(" + ".join(terms))
    return add_columns(
        features.withColumn("match_score", 1 / (1 + F.exp(-log_odds))),
        is_match="match_score >= 0.5",
    )


def evaluate_holdout(classified_patterns: DataFrame) -> DataFrame:
    """Return a single row with the pair count, precision and recall for the test split."""

    def count_test_pairs(condition: str) -> str:
        return f"coalesce(sum(pairs) FILTER (WHERE data_split = 'test' AND {condition}), 0)"

    return summarize(
        classified_patterns,
        test_pairs=count_test_pairs("true"),
        test_precision=safe_divide(
            count_test_pairs("is_match AND label = 1"), count_test_pairs("is_match")
        ),
        test_recall=safe_divide(
            count_test_pairs("is_match AND label = 1"), count_test_pairs("label = 1")
        ),
    )


def _add_derived_fields(records: DataFrame) -> DataFrame:
    tokenized = add_columns(records, words=words(ascii_lower(split_camel_case("name"))))
    derived = add_columns(tokenized, **_DERIVED_FIELDS).drop("words")
    return add_columns(
        derived, **{name: f"nullif({name}, '')" for name in _DERIVED_FIELDS}
    )
