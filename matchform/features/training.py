"""Build labelled training and validation sets from raw match lines.

``scope`` lists columns, such as a league's folder, that partition the lines into independent sets.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from matchform.features.form import (
    DEFAULT_WINDOW,
    FORM_FEATURES,
    FORM_COLUMNS,
    team_timeline,
    with_form,
)
from matchform.features.lines import (
    filter_dated_lines,
    pivot_sides,
    team_rows,
    with_match_day,
)
from matchform.features.teams import encode_teams
from matchform.functions.matches import (
    MATCH_KEY_COLUMNS,
    encode_result,
    match_key_error,
    match_key,
)

MODEL_INPUTS = [*FORM_COLUMNS, "home_code", "away_code"]
# Within a day, training lines come before validation lines.
_UNION_ORDER = ("match_day", "is_validation", "line_id", "is_away")
_ORIGIN_EXPR = "IF(is_validation, 'validation_matches', 'train_matches') AS origin"


def union_splits(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Union both inputs by column name with an ``is_validation`` flag, keeping duplicates."""
    return train.withColumn("is_validation", lit(False)).unionByName(
        validation.withColumn("is_validation", lit(True)), allowMissingColumns=True
    )


def distinct_match_keys(lines: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the ``match_key`` of each distinct match in dated ``lines``."""
    matches = lines.select(*scope, *MATCH_KEY_COLUMNS).dropna().distinct()
    return matches.select(*scope, match_key().alias("match_key"))


def train_val_features(
    train: DataFrame,
    validation: DataFrame,
    window: int = DEFAULT_WINDOW,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute match features for the ``train`` and ``validation`` splits, with each line's score.

    Training features use only training lines. Validation is walk-forward: it uses all earlier lines
    of both inputs, and includes every line whose match is in the validation input. Dates may
    interleave, so each split needs its own window; filtering on ``split`` prunes the other one.
    """
    lines = union_splits(train, validation).select(
        *scope,
        "is_validation",
        "line_id",
        "match_date",
        *MATCH_KEY_COLUMNS[1:],
        "fthg",
        "ftag",
        "ftr",
    )
    timeline = team_timeline(lines, scope, _UNION_ORDER)
    dated_lines = filter_dated_lines(lines)
    sides = team_rows(dated_lines)
    validation_lines = dated_lines.filter("is_validation")

    def build_split_features(split: str, form: DataFrame) -> DataFrame:
        return pivot_sides(
            form, [*scope, "is_validation", "line_id"], FORM_FEATURES
        ).select(
            *scope,
            lit(split).alias("split"),
            expr(_ORIGIN_EXPR),
            "line_id",
            *MATCH_KEY_COLUMNS,
            "fthg",
            "ftag",
            "ftr",
            match_key().alias("match_key"),
            *FORM_COLUMNS,
        )

    train_features = build_split_features(
        "train", with_form(sides.filter("NOT is_validation"), timeline, window)
    )
    # One row per date keeps this broadcast small. It drops most training rows before the pivot shuffle.
    validation_dates = broadcast(validation_lines.select("match_day").distinct())
    candidates = with_form(sides, timeline, window).join(
        validation_dates, "match_day", "left_semi"
    )
    validation_features = build_split_features("validation", candidates).join(
        distinct_match_keys(validation_lines, scope), [*scope, "match_key"], "left_semi"
    )
    return train_features.unionByName(validation_features)


def labelled_inputs(
    features: DataFrame, dictionary: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add team codes and ``target``, keeping rows with a valid ``ftr`` and two known teams."""
    labelled = features.withColumn("target", encode_result("ftr")).filter(
        "target IS NOT NULL"
    )
    return encode_teams(labelled, dictionary, scope)


def training_matrix(
    features: DataFrame, dictionary: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Reduce :func:`train_val_features` to row IDs, the ordered model inputs and ``target``."""
    return labelled_inputs(features, dictionary, scope).select(
        *scope, "split", "origin", "line_id", *MODEL_INPUTS, "target"
    )


def rejected_lines(train: DataFrame, validation: DataFrame) -> DataFrame:
    """Return the full lines excluded from the training matrix, with origin and rejection reason."""
    reason = match_key_error().when(encode_result("ftr").isNull(), "bad_result")
    lines = with_match_day(union_splits(train, validation))
    rejected = lines.select(expr(_ORIGIN_EXPR), "*", reason.alias("reason"))
    return rejected.filter("reason IS NOT NULL").drop("is_validation", "match_day")
