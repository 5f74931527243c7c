"""Batch jobs over the labelled table: validation, indexes, feature vectors and splits.

Each function takes a session and the folder holding the tables (``census.parquet``), reads
whole tables and returns a DataFrame; jobs that persist output write below a fresh run folder
in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.operators import features as fx
from loglens.operators.split import DEFAULT_WEIGHTS, assign_split
from loglens.session import run_dir
from loglens.sources import models as model_io
from loglens.sources.splits import read_split as read_split_rows
from loglens.sources.splits import write_splits, write_table
from loglens.sources.tables import read_spread

SPEC = fx.CENSUS


def census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_spread(spark, data_dir, "census")


def validate_census_rows(spark: SparkSession, data_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Per person: complete or not, the null feature/label columns, and the number of copies.

    Invalid persons are also written to a quarantine table (a fresh run folder by default).
    """
    table = census(spark, data_dir)
    target = quarantine_path or f"{run_dir(spark, 'quarantine')}/census"
    write_table(fx.invalid_rows(table, SPEC), target)
    return fx.validate_rows(table, SPEC)


def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label values numbered by falling count of valid persons, ties by value."""
    return fx.label_indexes(fx.valid_rows(census(spark, data_dir), SPEC), SPEC)


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values of every categorical numbered by falling count of valid persons, ties by value."""
    return fx.value_indexes(fx.valid_rows(census(spark, data_dir), SPEC), list(SPEC.categorical))


def one_hot_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which column (and which category) sets every slot of the assembled vector."""
    return fx.slot_layout(fx.valid_rows(census(spark, data_dir), SPEC), SPEC)


def _featurized(spark: SparkSession, data_dir: str, max_categories: int = 4, p: float = 1.0):
    valid = fx.valid_rows(census(spark, data_dir), SPEC)
    model = fx.fit_features(valid, SPEC, max_categories, p)
    return model, fx.transform(model, valid, SPEC)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid person's raw vector: five numbers, then the one-hot blocks."""
    _, rows = _featurized(spark, data_dir)
    return fx.as_arrays(rows.select(SPEC.id_col, fx.LABEL_INDEX, fx.FEATURES), fx.FEATURES)


def index_feature_slots(spark: SparkSession, data_dir: str, max_categories: int = 4) -> DataFrame:
    """The recoding of every slot with at most ``max_categories`` distinct values."""
    model, _ = _featurized(spark, data_dir, max_categories)
    return spark.createDataFrame(
        fx.slot_recoding(model), "slot int, value double, slot_index double"
    )


def normalize_features(spark: SparkSession, data_dir: str, p: float = 1.0) -> DataFrame:
    """Indexed vectors scaled to unit p-norm (zero vectors unchanged)."""
    _, rows = _featurized(spark, data_dir, p=p)
    return fx.as_arrays(rows.select(SPEC.id_col, fx.NORMALIZED), fx.NORMALIZED)


def featurize_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature chain on valid persons and apply it; invalid rows are set aside."""
    _, rows = _featurized(spark, data_dir)
    return fx.as_arrays(
        rows.select(SPEC.id_col, fx.LABEL_INDEX, fx.INDEXED, fx.NORMALIZED), fx.INDEXED, fx.NORMALIZED
    )


def split_census(
    spark: SparkSession, data_dir: str, weights: Sequence[float] = DEFAULT_WEIGHTS, seed: int = 42
) -> DataFrame:
    """Each valid person in exactly one of train (1), validation (2) and test (3)."""
    valid = fx.valid_rows(census(spark, data_dir), SPEC)
    return assign_split(valid.select(SPEC.id_col), SPEC.id_col, weights, seed)


def featurize_and_split_to(
    census_rows: DataFrame,
    out_root: str,
    weights: Sequence[float] = DEFAULT_WEIGHTS,
    seed: int = 42,
) -> dict[str, str]:
    """Fit features on all valid rows, save the model, write quarantine and the three splits.

    Layout below ``out_root``: ``features`` (the fitted chain, overwritten), ``quarantine``
    (invalid rows) and ``splits`` (featurised rows partitioned by split; never overwritten).
    """
    paths = {
        "features": f"{out_root}/features",
        "quarantine": f"{out_root}/quarantine",
        "splits": f"{out_root}/splits",
    }
    write_table(fx.invalid_rows(census_rows, SPEC), paths["quarantine"])
    # Kept for the passes that fit the chain and the one that writes, so that copies are dropped once.
    valid = fx.valid_rows(census_rows.select(SPEC.id_col, *SPEC.checked), SPEC).persist()
    try:
        model = fx.fit_features(valid, SPEC)
        model_io.save_model(model, paths["features"])
        rows = fx.transform(model, valid, SPEC).select(
            SPEC.id_col, fx.LABEL_INDEX, fx.INDEXED, fx.NORMALIZED, SPEC.label
        )
        write_splits(assign_split(rows, SPEC.id_col, weights, seed), paths["splits"])
    finally:
        valid.unpersist()
    return paths


def featurize_and_split(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the featurise-and-split job and return every written row."""
    root = out_root or run_dir(spark, "featurize_and_split")
    paths = featurize_and_split_to(census(spark, data_dir), root)
    written = spark.read.parquet(paths["splits"])
    return fx.as_arrays(
        written.select(SPEC.id_col, "split", fx.LABEL_INDEX, fx.INDEXED, fx.NORMALIZED),
        fx.INDEXED,
        fx.NORMALIZED,
    )


def read_split(spark: SparkSession, data_dir: str, split: int = 1, out_root: str | None = None) -> DataFrame:
    """Read one written split back unchanged.

    The splits are those written for this table by the featurise-and-split job (written once
    and kept), or, with ``out_root``, a fresh run of that job into ``out_root``.
    """
    if out_root:
        splits = featurize_and_split_to(census(spark, data_dir), out_root)["splits"]
    else:
        from loglens.plans.modelstore import featurized_splits

        splits = f"{featurized_splits(spark, data_dir)}/splits"
    rows = read_split_rows(spark, splits, split)
    return fx.as_arrays(
        rows.select(SPEC.id_col, "split", fx.LABEL_INDEX, fx.INDEXED, fx.NORMALIZED),
        fx.INDEXED,
        fx.NORMALIZED,
    )


def reload_feature_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Save the fitted chain, load it back and check it transforms every valid person alike."""
    valid = fx.valid_rows(census(spark, data_dir), SPEC)
    fitted = fx.fit_features(valid, SPEC)
    path = model_path or f"{run_dir(spark, 'feature_model')}/features"
    model_io.save_model(fitted, path, overwrite=model_path is None)
    loaded = model_io.load_features(path)
    prepared = fx.prepare_input(valid, SPEC)
    # The loaded chain writes to suffixed columns so both run in one pass over the rows.
    before = fitted.transform(prepared).select(
        SPEC.id_col, *SPEC.numeric, *SPEC.categorical, SPEC.label,
        F.col(fx.LABEL_INDEX).alias("fitted_label_index"),
        F.col(fx.NORMALIZED).alias("fitted_norm"),
    )
    after = loaded.transform(before)
    out = after.select(
        SPEC.id_col,
        fx.LABEL_INDEX,
        F.col(fx.NORMALIZED),
        (
            (F.col(fx.LABEL_INDEX) == F.col("fitted_label_index"))
            & (vector_to_array(F.col(fx.NORMALIZED)) == vector_to_array(F.col("fitted_norm")))
        ).alias("same_as_fitted"),
    )
    return fx.as_arrays(out, fx.NORMALIZED)


# Reference SQL (DuckDB dialect) stating exactly what the jobs above return, over tables
# registered as views under their names. Used by the tests to check the Spark plans.

_PERSONS_CTE = """persons AS (SELECT DISTINCT ON (person_id) * FROM census),
valid AS (
  SELECT * FROM persons
  WHERE age IS NOT NULL AND workclass IS NOT NULL AND education IS NOT NULL
    AND education_num IS NOT NULL AND marital_status IS NOT NULL AND occupation IS NOT NULL
    AND relationship IS NOT NULL AND race IS NOT NULL AND sex IS NOT NULL
    AND capital_gain IS NOT NULL AND capital_loss IS NOT NULL AND hours_per_week IS NOT NULL
    AND label IS NOT NULL
)"""

_CATEGORY_INDEX_CTE = """stacked AS (
  UNPIVOT (SELECT workclass, education, marital_status, occupation, relationship, race, sex FROM valid)
  ON workclass, education, marital_status, occupation, relationship, race, sex
  INTO NAME "column" VALUE value
),
idx AS (
  SELECT "column", value, count(*) AS persons,
         (row_number() OVER (PARTITION BY "column" ORDER BY count(*) DESC, value) - 1)::DOUBLE AS value_index
  FROM stacked GROUP BY "column", value
)"""

VALIDATE_CENSUS_ROWS_SQL = """
SELECT person_id, len(null_columns) = 0 AS valid, null_columns, copies
FROM (
  SELECT person_id, count(*) AS copies,
    first(list_filter([
      CASE WHEN age IS NULL THEN 'age' END,
      CASE WHEN workclass IS NULL THEN 'workclass' END,
      CASE WHEN education IS NULL THEN 'education' END,
      CASE WHEN education_num IS NULL THEN 'education_num' END,
      CASE WHEN marital_status IS NULL THEN 'marital_status' END,
      CASE WHEN occupation IS NULL THEN 'occupation' END,
      CASE WHEN relationship IS NULL THEN 'relationship' END,
      CASE WHEN race IS NULL THEN 'race' END,
      CASE WHEN sex IS NULL THEN 'sex' END,
      CASE WHEN capital_gain IS NULL THEN 'capital_gain' END,
      CASE WHEN capital_loss IS NULL THEN 'capital_loss' END,
      CASE WHEN hours_per_week IS NULL THEN 'hours_per_week' END,
      CASE WHEN label IS NULL THEN 'label' END
    ], lambda x: x IS NOT NULL)) AS null_columns
  FROM census GROUP BY person_id
)
"""

INDEX_LABELS_SQL = f"""
WITH {_PERSONS_CTE}
SELECT label, count(*) AS persons,
       (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::DOUBLE AS label_index
FROM valid GROUP BY label
"""

INDEX_CATEGORIES_SQL = f"""
WITH {_PERSONS_CTE},
{_CATEGORY_INDEX_CTE}
SELECT "column", value, persons, value_index FROM idx
"""

_LAYOUT_CTE = """sizes AS (
  SELECT "column", count(*) - 1 AS width,
    CASE "column" WHEN 'workclass' THEN 0 WHEN 'education' THEN 1 WHEN 'marital_status' THEN 2
      WHEN 'occupation' THEN 3 WHEN 'relationship' THEN 4 WHEN 'race' THEN 5 ELSE 6 END AS pos
  FROM idx GROUP BY "column"
),
offsets AS (
  SELECT "column", width, pos,
    5 + coalesce(sum(width) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM sizes
)"""

ONE_HOT_LAYOUT_SQL = f"""
WITH {_PERSONS_CTE},
{_CATEGORY_INDEX_CTE},
{_LAYOUT_CTE}
SELECT slot::INTEGER AS slot, source, value FROM (
  SELECT i AS slot, c AS source, NULL::VARCHAR AS value
  FROM (VALUES (0, 'age'), (1, 'education_num'), (2, 'capital_gain'), (3, 'capital_loss'),
               (4, 'hours_per_week')) t(i, c)
  UNION ALL
  SELECT off + value_index AS slot, i."column" AS source, i.value
  FROM idx i JOIN offsets o ON i."column" = o."column"
  WHERE i.value_index < o.width
)
"""


_CATEGORICALS = ("workclass", "education", "marital_status", "occupation", "relationship", "race", "sex")

_ASSEMBLED_CTE = (
    """labels AS (
  SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::DOUBLE AS label_index
  FROM valid GROUP BY label
),
positions AS (
  SELECT v.person_id, l.label_index, v.age, v.education_num, v.capital_gain, v.capital_loss,
         v.hours_per_week,
"""
    + ",\n".join(f"         i{n}.value_index AS i{n}, o{n}.width AS w{n}" for n in range(len(_CATEGORICALS)))
    + """
  FROM valid v JOIN labels l ON v.label = l.label
"""
    + "".join(
        f"  JOIN idx i{n} ON i{n}.\"column\" = '{c}' AND i{n}.value = v.{c}\n"
        f"  JOIN offsets o{n} ON o{n}.\"column\" = '{c}'\n"
        for n, c in enumerate(_CATEGORICALS)
    )
    + """),
assembled AS (
  SELECT person_id, label_index,
    [age::DOUBLE, education_num, capital_gain, capital_loss, hours_per_week]
"""
    + "".join(
        f"    || list_transform(range(w{n}), lambda j: CASE WHEN j = i{n} THEN 1.0 ELSE 0.0 END)\n"
        for n in range(len(_CATEGORICALS))
    )
    + """    AS features
  FROM positions
)"""
)

ASSEMBLE_FEATURES_SQL = f"""
WITH {_PERSONS_CTE},
{_CATEGORY_INDEX_CTE},
{_LAYOUT_CTE},
{_ASSEMBLED_CTE}
SELECT person_id, label_index, features FROM assembled
"""

INDEX_FEATURE_SLOTS_SQL = f"""
WITH {_PERSONS_CTE},
{_CATEGORY_INDEX_CTE},
{_LAYOUT_CTE},
{_ASSEMBLED_CTE},
slot_values AS (
  SELECT DISTINCT (s.i - 1)::INTEGER AS slot, s.x AS value
  FROM assembled, LATERAL (SELECT unnest(features) AS x, generate_subscripts(features, 1) AS i) s
),
small AS (SELECT slot FROM slot_values GROUP BY slot HAVING count(*) <= 4)
SELECT slot, value,
       (row_number() OVER (PARTITION BY slot ORDER BY value <> 0, value) - 1)::DOUBLE AS slot_index
FROM slot_values WHERE slot IN (SELECT slot FROM small)
"""

SPLIT_CENSUS_SQL = f"""
WITH {_PERSONS_CTE},
fractions AS (
  SELECT person_id,
         ('0x' || substr(md5('42:' || person_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u
  FROM valid
)
SELECT person_id, (CASE WHEN u < 0.64 THEN 1 WHEN u < 0.8 THEN 2 ELSE 3 END)::INTEGER AS split
FROM fractions
"""
