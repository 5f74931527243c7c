"""Scoring of log events: decoding, error classification, prediction and match flags.

Every record gives exactly one output row. Failures are classified up front with column
expressions (no exception ever reaches a task): the first that applies of

* ``invalid_json`` - the value is not exactly one JSON object,
* ``bad_field`` - ``action`` lacks a required member, or one is null or of the wrong type,
* ``unseen_value`` - a categorical or label value the fitted indexers do not know,
* ``bad_time`` - ``time`` is missing, not text, or not ``yyyy-MM-ddTHH:mm:ss.SSSZ``.

Failing rows are given known-valid filler values, go through the same fitted models as the
others (so the plan stays one narrow map) and get null outputs afterwards.

Consumers should not filter on ``error`` before an aggregate: the optimizer pushes such a
filter below the decoding projection, which then appears twice in the generated code. Count
non-null outputs instead (``count(inferred)``) and drop empty groups after aggregating.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.functions.envelopes import member, with_parsed
from loglens.functions.eventtime import parse_event_time
from loglens.functions.text import utf8_text
from loglens.operators import features as fx
from loglens.operators.features import FeatureSpec
from loglens.operators.training import PREDICTION

_INTEGER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL\\(\\d+,0\\))$"
_NUMBER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\\(\\d+,\\d+\\))$"

INVALID_JSON = "invalid_json"
BAD_FIELD = "bad_field"
UNSEEN_VALUE = "unseen_value"
BAD_TIME = "bad_time"


def label_text(index: Column, labels: Sequence[str]) -> Column:
    """Text of a class index, from the fitted label order (a literal array: no join)."""
    return F.element_at(F.array(*[F.lit(v) for v in labels]), index.cast("int") + F.lit(1))


def index_of(text: Column, indexes: dict[str, float]) -> Column:
    """Class index of a label text among the few given; null for any other."""
    index = F.lit(None).cast("double")
    for label, value in indexes.items():
        index = F.when(text == F.lit(label), F.lit(value)).otherwise(index)
    return index


def decode_events(records: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Typed event columns from raw log records, plus a decode ``error`` (without unseen checks).

    Adds ``key`` and ``value`` as text, the spec's feature and label columns, ``time`` (event
    time) and ``error``; keeps ``topic``, ``partition``, ``offset`` and ``timestamp``.
    """
    passthrough = [c for c in ("topic", "partition", "offset", "timestamp") if c in records.columns]
    texts = records.select(
        *passthrough,
        utf8_text(F.col("key")).alias("key"),
        utf8_text(F.col("value")).alias("value"),
    )
    parsed = with_parsed(texts, "value")
    fields = spec.numeric + spec.categorical + (spec.label,)
    # Each stage is its own projection, so no variant expression is evaluated twice and the
    # generated code stays small enough for whole-stage code generation.
    members = parsed.select(
        *passthrough,
        "key",
        "value",
        "_is_object",
        member(F.col("_json"), "time").alias("_time"),
        *[
            F.try_variant_get(F.col("_json"), f'$.action["{spec.event_name(c)}"]', "variant").alias(f"_m{i}")
            for i, c in enumerate(fields)
        ],
    )
    kinds = members.select(
        "*",
        F.schema_of_variant(F.col("_time")).alias("_time_kind"),
        *[F.schema_of_variant(F.col(f"_m{i}")).alias(f"_k{i}") for i in range(len(fields))],
    )
    typed: dict[str, Column] = {}
    checks = []
    for i, c in enumerate(fields):
        raw, kind = F.col(f"_m{i}"), F.col(f"_k{i}")
        if c in spec.integer:
            ok = kind.rlike(_INTEGER_TYPES)
            typed[c] = F.when(ok, F.try_variant_get(raw, "$", "double"))
        elif c in spec.numeric:
            ok = kind.rlike(_NUMBER_TYPES)
            typed[c] = F.when(ok, F.try_variant_get(raw, "$", "double"))
        else:
            ok = kind == F.lit("STRING")
            typed[c] = F.when(ok, F.try_variant_get(raw, "$", "string"))
        checks.append(F.coalesce(ok, F.lit(False)).alias(f"_ok{i}"))
    time_text = F.when(
        F.col("_time_kind") == F.lit("STRING"), F.try_variant_get(F.col("_time"), "$", "string")
    )
    values = kinds.select(
        *passthrough,
        "key",
        "value",
        "_is_object",
        *[expr.alias(c) for c, expr in typed.items()],
        *checks,
        parse_event_time(time_text).alias("time"),
    )
    type_ok = F.lit(True)
    for i in range(len(fields)):
        type_ok = type_ok & F.col(f"_ok{i}")
    error = (
        F.when(~F.col("_is_object"), F.lit(INVALID_JSON))
        .when(~type_ok, F.lit(BAD_FIELD))
        .when(F.col("time").isNull(), F.lit(BAD_TIME))
    )
    return values.select(*passthrough, "key", "value", *typed.keys(), "time", error.alias("error"))


def unseen_check(spec: FeatureSpec, known: dict[str, Sequence[str]]) -> Column:
    """True when some categorical or label value is not among the known values."""
    unseen = F.lit(False)
    for c in spec.categorical + (spec.label,):
        unseen = unseen | ~F.coalesce(F.col(c).isin(list(known[c])), F.lit(False))
    return unseen


def with_unseen(error: Column, unseen: Column) -> Column:
    """The decode error with ``unseen_value`` in its place: after field errors, before a bad time."""
    return F.when(error.isin(INVALID_JSON, BAD_FIELD), error).when(unseen, F.lit(UNSEEN_VALUE)).otherwise(error)


def classify_errors(decoded: DataFrame, spec: FeatureSpec, known: dict[str, Sequence[str]]) -> DataFrame:
    """Insert ``unseen_value`` in the error order (after field checks, before the time)."""
    return decoded.withColumn("error", with_unseen(F.col("error"), unseen_check(spec, known)))


def with_fillers(decoded: DataFrame, spec: FeatureSpec, known: dict[str, Sequence[str]]) -> DataFrame:
    """Replace the inputs of failing rows with valid values so the fitted chain never fails."""
    failing = F.col("error").isNotNull()
    out = decoded
    for c in spec.numeric:
        out = out.withColumn(c, F.when(failing, F.lit(0.0)).otherwise(F.col(c).cast("double")))
    for c in spec.categorical + (spec.label,):
        out = out.withColumn(c, F.when(failing, F.lit(known[c][0])).otherwise(F.col(c)))
    return out


def score_events(
    records: DataFrame,
    spec: FeatureSpec,
    features: PipelineModel,
    classifier,
    null_failed_time: bool = True,
) -> DataFrame:
    """One row per record: topic, partition, offset, key, inferred, matched, time, error.

    With ``null_failed_time=False`` a failing record keeps its parsed event time (outputs are
    still null), which is what windowed summaries group on.
    """
    known = fx.fitted_values(features, spec)
    decoded = classify_errors(decode_events(records, spec), spec, known)
    prepared = with_fillers(decoded, spec, known)
    scored = classifier.transform(features.transform(prepared))
    failing = F.col("error").isNotNull()
    predicted = label_text(F.col(PREDICTION), known[spec.label])
    return scored.select(
        "topic",
        "partition",
        "offset",
        "key",
        F.when(~failing, F.col(PREDICTION)).alias("inferred"),
        F.when(~failing, (predicted == F.col(spec.label)).cast("double")).alias("matched"),
        (F.when(~failing, F.col("time")) if null_failed_time else F.col("time")).alias("time"),
        "error",
    )


MISSING_VALUE = "missing_value"


def score_people(people: DataFrame, spec: FeatureSpec, features: PipelineModel, classifier) -> DataFrame:
    """Prediction, predicted_label and error for rows with the spec's features; a label is not needed.

    ``error`` is ``missing_value`` when a feature is null, else ``unseen_value`` when a category is not
    among those the chain was fitted on, else null. Only rows without an error have a prediction. The
    rows' own label and all columns that are no features are kept.
    """
    known = fx.fitted_values(features, spec)
    missing, unseen = F.lit(False), F.lit(False)
    for c in spec.numeric + spec.categorical:
        missing = missing | F.col(c).isNull()
    for c in spec.categorical:
        unseen = unseen | ~F.col(c).isin(known[c])
    error = F.when(missing, F.lit(MISSING_VALUE)).when(unseen, F.lit(UNSEEN_VALUE))
    # The chain also indexes a label: it gets one it knows, whatever the row has.
    own = F.col(spec.label) if spec.label in people.columns else F.lit(None).cast("string")
    flagged = people.withColumns({"error": error, "_own_label": own, spec.label: F.lit(known[spec.label][0])})
    kept = [c for c in people.columns if c not in spec.checked]
    scored = classifier.transform(features.transform(with_fillers(flagged, spec, known)))
    fine = F.col("error").isNull()
    return scored.select(
        *kept,
        F.col("_own_label").alias(spec.label),
        F.when(fine, F.col(PREDICTION)).alias("prediction"),
        F.when(fine, label_text(F.col(PREDICTION), known[spec.label])).alias("predicted_label"),
        "error",
    )


# The labels that the rule below predicts.
BASELINE_LABELS = (" high", " low")


def baseline_prediction(
    education_num: Column, capital_gain: Column, marital_status: Column, hours_per_week: Column
) -> Column:
    """A fixed rule classifier for census-like rows, used when no trained model is wanted.

    Predicts `` high`` for people with at least 13 years of education, capital gains above
    6000, or who are married and work at least 45 hours a week; `` low`` otherwise.
    """
    high = (
        (education_num >= F.lit(13))
        | (capital_gain > F.lit(6000))
        | ((marital_status == F.lit(" Married")) & (hours_per_week >= F.lit(45)))
    )
    return F.when(high, F.lit(BASELINE_LABELS[0])).otherwise(F.lit(BASELINE_LABELS[1]))
