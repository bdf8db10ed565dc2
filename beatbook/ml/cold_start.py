"""Cold-start scoring for incidents whose offence code was not seen in training.

An unseen code is encoded as all zeros, so the model treats it like the rare codes that no tree splits on. The
other columns usually identify its offence family, so the incident is instead scored once with each known code
of that family (its donor codes), and the result is the weighted average of those scores.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from beatbook.functions.values import all_not_null, literal
from beatbook.ml import training
from beatbook.operators import metrics
from beatbook.operators.joins import broadcast_if_small
from beatbook.workspace import get_cluster_parallelism, create_local_df, materialize

# Offence code families, from most to least specific.
FAMILIES = {
    "type_and_fbi_code": ("primary_type", "fbi_code"),
    "type": ("primary_type",),
    "fbi_code": ("fbi_code",),
}
# A code with this many training rows gets half the weight of a very frequent one.
HALF_CREDIBILITY_ROWS = 20


def _explode_families(df: DataFrame) -> DataFrame:
    """Explode each row into one row per family with a non-null key, adding ``breadth`` and the ``family`` key."""
    family_keys = ", ".join(
        f"IF({all_not_null(columns)}, array({', '.join(columns)}), NULL)"
        for columns in FAMILIES.values()
    )
    return df.selectExpr(
        "*", f"posexplode(array({family_keys})) AS (breadth, family)"
    ).filter("family IS NOT NULL")


def _find_donor_codes(train_df: DataFrame) -> DataFrame:
    """Return the known codes of every family, each with its most frequent primary type and a credibility weight."""
    counts_df = (
        train_df.filter("iucr IS NOT NULL")
        .groupBy("primary_type", "fbi_code", "iucr")
        .count()
    )
    return (
        _explode_families(counts_df)
        .groupBy("breadth", "family", expr("iucr AS donor_code"))
        .agg(
            expr("max(struct(count, primary_type)).primary_type AS donor_type"),
            expr(f"sum(count) / (sum(count) + {HALF_CREDIBILITY_ROWS}) AS weight"),
        )
    )


def score_unseen_codes(
    model: PipelineModel, train_df: DataFrame, incidents_df: DataFrame, key_col: str
) -> DataFrame:
    """Score the incidents whose ``iucr`` is not among the model's categories. ``key_col`` must be unique.

    ``plain_probability`` is the model's direct score and ``probability`` the weighted average over donor codes; they
    are equal if no family matches. Each incident is scored once per code in its family, so the fan-out is bounded by
    the model's number of categories.
    """
    known_codes_df = create_local_df(
        incidents_df.sparkSession,
        [(code,) for code in model.stages[0].known_categories("iucr")],
        "iucr STRING",
    )
    unseen_df = materialize(
        incidents_df.filter("iucr IS NOT NULL").join(
            broadcast_if_small(known_codes_df), "iucr", "anti"
        )
    )
    donors_df = broadcast_if_small(_find_donor_codes(train_df))

    # Repartition explicitly, or Spark would size these tasks by the small input rather than the join's fan-out.
    narrowest_family_df = (
        _explode_families(unseen_df)
        .join(donors_df, ["breadth", "family"], "semi")
        .repartition(get_cluster_parallelism(incidents_df.sparkSession), key_col)
        .selectExpr("*", f"min(breadth) OVER (PARTITION BY {key_col}) AS narrowest")
        .filter("breadth = narrowest")
    )
    imputed_df = narrowest_family_df.join(donors_df, ["breadth", "family"]).withColumns(
        {"iucr": col("donor_code"), "primary_type": col("donor_type")}
    )
    donor_scores_df = (
        training.score(model, imputed_df)
        .groupBy(key_col, "breadth")
        .agg(
            expr("count(*) AS donor_codes"),
            expr("sum(weight * probability) / sum(weight) AS borrowed"),
        )
    )
    return (
        training.score(model, unseen_df)
        .withColumnRenamed("probability", "plain_probability")
        .join(donor_scores_df, key_col, "left")
        .selectExpr(
            *dict.fromkeys([key_col, "id", "iucr", "primary_type"]),
            f"coalesce(elt(breadth + 1, {', '.join(map(literal, FAMILIES))}), 'none') AS borrowed_by",
            "coalesce(donor_codes, 0) AS donor_codes",
            "plain_probability",
            "coalesce(borrowed, plain_probability) AS probability",
        )
        .selectExpr("*", f"{metrics.prediction()} AS prediction")
    )
