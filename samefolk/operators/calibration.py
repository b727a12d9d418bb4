"""Calibrate match probabilities against analysts' review decisions."""

from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame

from samefolk.functions.sql import array, double
from samefolk.operators.frames import add_columns, summarize
from samefolk.operators.joins import lookup_join
from samefolk.operators.matches import UNORDERED_PAIR_KEYS, with_unordered_keys
from samefolk.operators.review import latest_verdicts
from samefolk.session import checkpoint

# The model is collected to the driver and inlined in the query plan. It has about n^(1/3) steps for n labelled rows.
MAX_STEPS = 100_000


def calibrate(review_matches: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return each review queue row with its ``accepted`` flag and calibrated probability, ``accept_chance``.

    The probability comes from an isotonic regression on the accepted and rejected rows, evaluated as a step function,
    and is null if there are no such rows. Rows are aggregated by score before fitting, and the model keeps only the
    boundaries of each constant segment, so it stays far smaller than the data.
    """
    outcomes = checkpoint(
        lookup_join(
            with_unordered_keys(review_matches),
            latest_verdicts(decisions),
            *UNORDERED_PAIR_KEYS,
        ).selectExpr(
            "row_id",
            "match_probability",
            "CASE decision WHEN 'accept' THEN true WHEN 'reject' THEN false END AS accepted",
        )
    )
    labelled = outcomes.filter("accepted IS NOT NULL")
    if labelled.isEmpty():
        return add_columns(outcomes, accept_chance="double(NULL)")

    accept_rates = summarize(
        labelled, "match_probability", rate="avg(int(accepted))", rows="count(*)"
    )
    model = IsotonicRegression(
        featuresCol="match_probability", labelCol="rate", weightCol="rows"
    ).fit(accept_rates)
    if len(model.boundaries) > MAX_STEPS:
        raise ValueError(
            f"The calibration has more than {MAX_STEPS} steps; round the match probabilities first."
        )
    bucketizer = Bucketizer(
        splits=[-inf, *model.boundaries.tolist(), inf],
        inputCol="match_probability",
        outputCol="step",
    )
    probabilities = array(map(double, [model.predictions[0], *model.predictions]))
    return add_columns(
        bucketizer.transform(outcomes), accept_chance=f"{probabilities}[int(step)]"
    ).drop("step")
