"""Batch monitoring jobs: decode the topic log, score events, summarise per key and window.

Two predictors are available. The trained one uses the models from
:mod:`loglens.plans.modelstore`. The baseline one is a fixed rule
(:func:`loglens.operators.scoring.baseline_prediction`) that needs no training, which makes
the monitoring reports reproducible exactly and usable before a model exists.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import features as fx
from loglens.operators import metrics
from loglens.operators import scoring as sc
from loglens.operators.windows import newest_first, window_summary
from loglens.plans.census import SPEC, census
from loglens.plans.modelstore import trained_models
from loglens.session import shared_dir
from loglens.sources.tables import read_spread

def rule_indexes(valid: DataFrame) -> dict[str, float]:
    """Class indexes of the labels that the baseline rule predicts; two at most, whatever labels there are."""
    labels = fx.label_indexes(valid, SPEC).where(F.col("label").isin(*sc.BASELINE_LABELS))
    return {row["label"]: row["label_index"] for row in labels.collect()}


def baseline_scored_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid persons with the baseline rule's prediction index next to the label index."""
    valid = fx.valid_rows(census(spark, data_dir), SPEC)
    predicted = sc.baseline_prediction(
        F.col("education_num"), F.col("capital_gain"), F.col("marital_status"), F.col("hours_per_week")
    )
    labels = fx.label_indexes(valid, SPEC).select(F.col("label").alias(SPEC.label), F.col("label_index").alias(fx.LABEL_INDEX))
    return valid.join(labels, SPEC.label).select(
        SPEC.id_col, fx.LABEL_INDEX, sc.index_of(predicted, rule_indexes(valid)).alias("prediction")
    )


def match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched, total, mismatched and percent of the baseline predictions."""
    return metrics.match_report(baseline_scored_census(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid persons per (true class, baseline prediction) pair."""
    return metrics.confusion_matrix(baseline_scored_census(spark, data_dir))


def weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted F1 of the baseline predictions over valid persons, and its error."""
    return metrics.weighted_f1(metrics.confusion_matrix(baseline_scored_census(spark, data_dir)))


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per true class, with the class's label text."""
    valid = fx.valid_rows(census(spark, data_dir), SPEC)
    per_class = metrics.per_class_metrics(metrics.confusion_matrix(baseline_scored_census(spark, data_dir)))
    return per_class.join(fx.label_indexes(valid, SPEC).select("label_index", "label"), "label_index").select(
        "label_index",
        "label",
        "support",
        "predicted",
        "precision",
        "recall",
        "f1",
    )


def decoded_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return sc.decode_events(read_spread(spark, data_dir, "topic_log"), SPEC)


def decode_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that cannot be scored, counted per topic and reason."""
    valid = fx.valid_rows(census(spark, data_dir), SPEC)
    texts = [*SPEC.categorical, SPEC.label]
    shared_dir(spark)
    # Equal events are counted first and stored, so that the joins below neither repeat the decoding nor
    # carry every event. The values known to training are joined, however many there are.
    counts = decoded_log(spark, data_dir).groupBy("topic", "error", *texts).agg(F.count("*").alias("n")).checkpoint(eager=True)
    known = fx.value_indexes(valid, texts).select("column", "value").checkpoint(eager=True)
    unseen = F.lit(False)
    for c in texts:
        own = known.where(F.col("column") == c).select(F.col("value").alias(c), F.lit(True).alias(f"_known_{c}"))
        counts = counts.join(own, c, "left")
        unseen = unseen | F.col(f"_known_{c}").isNull()
    classified = counts.select("topic", sc.with_unseen(F.col("error"), unseen).alias("error"), "n")
    return classified.where("error is not null").groupBy("topic", "error").agg(F.sum("n").alias("events"))


def baseline_scored_events(events: DataFrame, indexes: dict[str, float]) -> DataFrame:
    """Decoded events scored by the baseline rule: ``inferred`` index and ``matched`` flag.

    ``indexes`` are those of :func:`rule_indexes`.

    Records that fail to decode keep their row with null ``inferred`` and ``matched``; ``time``
    stays the parsed event time, so windowing filters only on that cheap expression.
    """
    predicted = sc.baseline_prediction(
        F.col("education_num"), F.col("capital_gain"), F.col("marital_status"), F.col("hours_per_week")
    )
    ok = F.col("error").isNull()
    return events.select(
        "key",
        "time",
        F.when(ok, sc.index_of(predicted, indexes)).alias("inferred"),
        F.when(ok, (predicted == F.col(SPEC.label)).cast("double")).alias("matched"),
    )


def baseline_summary(spark: SparkSession, data_dir: str, width: str = "4 minutes") -> DataFrame:
    valid = fx.valid_rows(census(spark, data_dir), SPEC)
    scored = baseline_scored_events(decoded_log(spark, data_dir), rule_indexes(valid))
    return window_summary(scored, width)


def window_summary_4min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and 4-minute window: baseline positives, matches and events."""
    return baseline_summary(spark, data_dir, "4 minutes")


def window_summary_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key and UTC day: baseline positives, matches and events."""
    return baseline_summary(spark, data_dir, "1 day")


def latest_windows(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """The newest ``n`` windows of the 4-minute summary, ranked."""
    return newest_first(baseline_summary(spark, data_dir), n)


def score_log_events(spark: SparkSession, data_dir: str, max_iter: int | None = None) -> DataFrame:
    """Every log record scored by the trained models, or its decode error."""
    from loglens.operators.training import GBTParams
    from loglens.plans.modelstore import TRAINING_ITERATIONS

    models = trained_models(spark, data_dir, GBTParams(max_iter=max_iter or TRAINING_ITERATIONS))
    return sc.score_events(read_spread(spark, data_dir, "topic_log"), SPEC, models.features, models.best)


def match_rate_by_key(spark: SparkSession, data_dir: str, max_iter: int | None = None) -> DataFrame:
    """Per record key: scored events, matches, match rate and predicted positives."""
    scored = score_log_events(spark, data_dir, max_iter)
    per_key = scored.groupBy("key").agg(
        F.count("inferred").alias("events"),
        F.sum("matched").alias("matched"),
        F.sum("inferred").alias("positives"),
    )
    return per_key.where(F.col("events") > 0).select(
        "key", "events", "matched", (F.col("matched") / F.col("events")).alias("match_rate"), "positives"
    )


def scored_window_summary(
    spark: SparkSession, data_dir: str, width: str = "4 minutes", max_iter: int | None = None
) -> DataFrame:
    """Per key and window: the trained model's positives, correct predictions and events.

    The batch form of the monitor: decode and score every log record with the saved feature
    chain and classifier, then summarise per key and epoch-aligned window.
    """
    from loglens.operators.training import GBTParams
    from loglens.plans.modelstore import TRAINING_ITERATIONS

    models = trained_models(spark, data_dir, GBTParams(max_iter=max_iter or TRAINING_ITERATIONS))
    scored = sc.score_events(
        read_spread(spark, data_dir, "topic_log"), SPEC, models.features, models.best, null_failed_time=False
    )
    return window_summary(scored, width)


# Reference SQL (DuckDB dialect) stating exactly what the baseline-rule jobs above return, over
# tables registered as views under their names. Used by the tests to check the Spark plans.

_VALID_LABELS_CTE = """persons AS (SELECT DISTINCT ON (person_id) * FROM census),
valid AS (
  SELECT * FROM persons
  WHERE age IS NOT NULL AND workclass IS NOT NULL AND education IS NOT NULL
    AND education_num IS NOT NULL AND marital_status IS NOT NULL AND occupation IS NOT NULL
    AND relationship IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL
    AND capital_gain IS NOT NULL AND capital_loss IS NOT NULL AND hours_per_week IS NOT NULL
    AND label IS NOT NULL
),
labels AS (
  SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::DOUBLE AS idx
  FROM valid GROUP BY label
)"""

_BASELINE_RULE = """CASE WHEN {e} >= 13 OR {g} > 6000 OR ({m} = ' Married' AND {h} >= 45)
          THEN ' high' ELSE ' low' END"""

_SCORED_CENSUS_CTE = (
    _VALID_LABELS_CTE
    + """,
scored AS (
  SELECT v.person_id, l.idx AS label_index, p.idx AS prediction
  FROM (SELECT *, """
    + _BASELINE_RULE.format(e="education_num", g="capital_gain", m="marital_status", h="hours_per_week")
    + """ AS predicted FROM valid) v
  LEFT JOIN labels l ON v.label = l.label
  LEFT JOIN labels p ON v.predicted = p.label
),
confusion AS (SELECT label_index, prediction, count(*) AS rows FROM scored GROUP BY ALL),
per_class AS (
  SELECT s.label_index, s.support, coalesce(pr.predicted, 0) AS predicted, coalesce(t.tp, 0) AS tp
  FROM (SELECT label_index, sum(rows) AS support FROM confusion GROUP BY label_index) s
  LEFT JOIN (SELECT prediction, sum(rows) AS predicted FROM confusion GROUP BY prediction) pr
    ON pr.prediction = s.label_index
  LEFT JOIN (SELECT label_index, rows AS tp FROM confusion WHERE label_index = prediction) t
    ON t.label_index = s.label_index
),
metrics AS (
  SELECT label_index, support, predicted,
    CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
    tp / support AS recall
  FROM per_class
),
f1s AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2.0 * precision * recall / (precision + recall)
                 ELSE 0.0 END AS f1
  FROM metrics
)"""
)

MATCH_REPORT_SQL = f"""
WITH {_SCORED_CENSUS_CTE}
SELECT count(*) FILTER (WHERE prediction = label_index) AS matched, count(*) AS total,
       count(*) - count(*) FILTER (WHERE prediction = label_index) AS mismatched,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE prediction = label_index) * 100.0 / count(*) END
         AS percent
FROM scored
"""

CONFUSION_MATRIX_SQL = f"""
WITH {_SCORED_CENSUS_CTE}
SELECT label_index, prediction, rows FROM confusion
"""

WEIGHTED_F1_SQL = f"""
WITH {_SCORED_CENSUS_CTE}
SELECT sum(f1 * support) / sum(support) AS f1, 1.0 - sum(f1 * support) / sum(support) AS error FROM f1s
"""

PER_CLASS_METRICS_SQL = f"""
WITH {_SCORED_CENSUS_CTE}
SELECT f.label_index, l.label, f.support, f.predicted, f.precision, f.recall, f.f1
FROM f1s f LEFT JOIN labels l ON l.idx = f.label_index
"""

EVENTS_CTE = (
    _VALID_LABELS_CTE
    + """,
texts AS (
  SELECT topic, "partition", "offset", decode(key) AS key,
         CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
  FROM topic_log
),
fields AS (
  SELECT *,
    coalesce(json_type(v) = 'OBJECT', false) AS is_object,
    coalesce(json_type(v, '$.action.age') IN ('BIGINT', 'UBIGINT'), false)
    AND coalesce(json_type(v, '$.action."education-num"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
    AND coalesce(json_type(v, '$.action."capital-gain"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
    AND coalesce(json_type(v, '$.action."capital-loss"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
    AND coalesce(json_type(v, '$.action."hours-per-week"') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), false)
    AND coalesce(json_type(v, '$.action.workclass') = 'VARCHAR', false)
    AND coalesce(json_type(v, '$.action.education') = 'VARCHAR', false)
    AND coalesce(json_type(v, '$.action."marital-status"') = 'VARCHAR', false)
    AND coalesce(json_type(v, '$.action.occupation') = 'VARCHAR', false)
    AND coalesce(json_type(v, '$.action.relationship') = 'VARCHAR', false)
    AND coalesce(json_type(v, '$.action.race') = 'VARCHAR', false)
    AND coalesce(json_type(v, '$.action.sex') = 'VARCHAR', false)
    AND coalesce(json_type(v, '$.action.label') = 'VARCHAR', false) AS fields_ok,
    TRY_CAST(json_extract(v, '$.action."education-num"') AS DOUBLE) AS education_num,
    TRY_CAST(json_extract(v, '$.action."capital-gain"') AS DOUBLE) AS capital_gain,
    TRY_CAST(json_extract(v, '$.action."hours-per-week"') AS DOUBLE) AS hours_per_week,
    json_extract_string(v, '$.action.workclass') AS workclass,
    json_extract_string(v, '$.action.education') AS education,
    json_extract_string(v, '$.action."marital-status"') AS marital_status,
    json_extract_string(v, '$.action.occupation') AS occupation,
    json_extract_string(v, '$.action.relationship') AS relationship,
    json_extract_string(v, '$.action.race') AS race,
    json_extract_string(v, '$.action.sex') AS sex,
    json_extract_string(v, '$.action.label') AS label,
    CASE WHEN json_type(v, '$.time') = 'VARCHAR' THEN json_extract_string(v, '$.time') END AS time_text
  FROM texts
),
events AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_text, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}Z')
         THEN timezone('UTC', try_strptime(time_text, '%Y-%m-%dT%H:%M:%S.%gZ')) END AS event_time
  FROM fields
)"""
)

DECODE_FAILURES_SQL = f"""
WITH {EVENTS_CTE},
classified AS (
  SELECT topic, CASE
    WHEN NOT is_object THEN 'invalid_json'
    WHEN NOT fields_ok THEN 'bad_field'
    WHEN workclass NOT IN (SELECT workclass FROM valid) OR education NOT IN (SELECT education FROM valid)
      OR marital_status NOT IN (SELECT marital_status FROM valid)
      OR occupation NOT IN (SELECT occupation FROM valid)
      OR relationship NOT IN (SELECT relationship FROM valid) OR race NOT IN (SELECT race FROM valid)
      OR sex NOT IN (SELECT sex FROM valid) OR label NOT IN (SELECT label FROM valid) THEN 'unseen_value'
    WHEN event_time IS NULL THEN 'bad_time'
  END AS error
  FROM events
)
SELECT topic, error, count(*) AS events FROM classified WHERE error IS NOT NULL GROUP BY topic, error
"""


def _window_summary_sql(width_us: int) -> str:
    return f"""
WITH {EVENTS_CTE},
scored AS (
  SELECT key, event_time, p.idx AS inferred,
         CASE WHEN e.predicted = e.label THEN 1.0 ELSE 0.0 END AS matched
  FROM (SELECT *, {_BASELINE_RULE.format(e="education_num", g="capital_gain", m="marital_status", h="hours_per_week")} AS predicted
        FROM events WHERE is_object AND fields_ok AND event_time IS NOT NULL) e
  LEFT JOIN labels p ON p.label = e.predicted
),
bucketed AS (
  SELECT *, epoch_us(event_time) - (epoch_us(event_time) % {width_us}) AS start_us FROM scored
)
SELECT key, timezone('UTC', make_timestamp(start_us)) AS window_start,
       timezone('UTC', make_timestamp(start_us + {width_us})) AS window_end,
       sum(inferred) AS inferred_sum, sum(matched) AS matched_sum, count(*) AS events
FROM bucketed GROUP BY key, start_us
"""


WINDOW_SUMMARY_SQL = _window_summary_sql(240_000_000)
WINDOW_SUMMARY_DAILY_SQL = _window_summary_sql(86_400_000_000)
LATEST_WINDOWS_SQL = f"""
WITH summary AS ({WINDOW_SUMMARY_SQL})
SELECT (row_number() OVER (ORDER BY window_start DESC, key ASC NULLS LAST))::INTEGER AS rank,
       key, window_start, window_end, inferred_sum, matched_sum, events
FROM summary ORDER BY window_start DESC, key ASC NULLS LAST LIMIT 30
"""
