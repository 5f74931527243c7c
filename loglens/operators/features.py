"""Feature preparation for a labelled table: validation, indexing, one-hot vectors and scaling.

Column roles live in a :class:`FeatureSpec`; the census layout is one value of it. The fitted
chain is a Spark ML ``PipelineModel`` so that the very same object transforms batch tables and
streaming DataFrames:

1. ``StringIndexer`` over the categoricals and the label (one fitting pass, values numbered by
   falling count, ties by ascending value),
2. ``OneHotEncoder`` with the last category dropped,
3. ``VectorAssembler``: the numbers, then the one-hot blocks in categorical order,
4. ``VectorIndexer``: slots with few distinct values are recoded as categories,
5. ``Normalizer``: unit p-norm, zero vectors unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Normalizer,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.functions.validation import null_column_names

LABEL_INDEX = "label_index"
FEATURES = "features"
INDEXED = "indexed_features"
NORMALIZED = "norm_features"


@dataclass(frozen=True)
class FeatureSpec:
    """Roles of the columns of a labelled table."""

    id_col: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    integer: tuple[str, ...] = field(default_factory=tuple)

    @property
    def checked(self) -> tuple[str, ...]:
        """Columns that must be non-null for a row to be usable."""
        return self.numeric + self.categorical + (self.label,)

    def event_name(self, column: str) -> str:
        """Name of a column inside an event payload (underscores written as hyphens)."""
        return column.replace("_", "-")

    def index_col(self, column: str) -> str:
        return LABEL_INDEX if column == self.label else f"{column}_index"

    def vector_col(self, column: str) -> str:
        return f"{column}_vec"


CENSUS = FeatureSpec(
    id_col="person_id",
    label="label",
    numeric=("age", "education_num", "capital_gain", "capital_loss", "hours_per_week"),
    categorical=(
        "workclass",
        "education",
        "marital_status",
        "occupation",
        "relationship",
        "race",
        "sex",
    ),
    integer=("age",),
)


def checked_in_table_order(df: DataFrame, spec: FeatureSpec) -> list[str]:
    """The checked columns in the order the table stores them."""
    wanted = set(spec.checked)
    return [c for c in df.columns if c in wanted]


def validate_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """One row per id: whether its features and label are complete, which are null, copies.

    Copies of a row share an id, so a grouped aggregate (with map-side partial aggregation,
    safe for a hot id) collapses them.
    """
    cols = checked_in_table_order(df, spec)
    per_id = df.groupBy(spec.id_col).agg(
        F.first(null_column_names(cols)).alias("null_columns"),
        F.count(F.lit(1)).alias("copies"),
    )
    return per_id.select(
        spec.id_col,
        (F.size("null_columns") == 0).alias("valid"),
        "null_columns",
        "copies",
    )


def distinct_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Each id once (copies of a row are identical)."""
    return df.dropDuplicates([spec.id_col])


def complete(spec: FeatureSpec) -> Column:
    """Whether a row's features and label are all present."""
    present = F.lit(True)
    for c in spec.checked:
        present = present & F.col(c).isNotNull()
    return present


def valid_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Each id once, keeping rows whose features and label are all present."""
    return distinct_rows(df.where(complete(spec)), spec)


def invalid_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Each id once, for rows with a missing feature or label, with the null column names."""
    cols = checked_in_table_order(df, spec)
    # The names are built for incomplete rows only: building them costs far more than a null check.
    incomplete = df.where(~complete(spec))
    return distinct_rows(incomplete.withColumn("null_columns", null_column_names(cols)), spec)


def value_indexes(valid: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, persons, value_index) numbered by falling count, ties by value.

    The counts are one grouped aggregate over the stacked columns; the numbering window runs
    over the small per-value result, one window partition per column.
    """
    stacked = valid.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
                    for c in columns
                ]
            )
        ).alias("cv")
    ).select("cv.column", "cv.value")
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("persons"))
    order = Window.partitionBy("column").orderBy(F.desc("persons"), F.asc("value"))
    return counts.withColumn("value_index", (F.row_number().over(order) - 1).cast("double"))


def label_indexes(valid: DataFrame, spec: FeatureSpec) -> DataFrame:
    """(label, persons, label_index) over valid rows."""
    return value_indexes(valid, [spec.label]).select(
        F.col("value").alias("label"), "persons", F.col("value_index").alias("label_index")
    )


def slot_layout(valid: DataFrame, spec: FeatureSpec) -> DataFrame:
    """(slot, source, value) for every slot of the assembled vector.

    Numbers take the first slots; then each categorical contributes one slot per category
    index except the last. Offsets come from a running sum over the few categorical columns.
    """
    numbers = valid.sparkSession.createDataFrame(
        [(i, c) for i, c in enumerate(spec.numeric)], "slot int, source string"
    ).withColumn("value", F.lit(None).cast("string"))
    order = {c: i for i, c in enumerate(spec.categorical)}
    idx = value_indexes(valid, list(spec.categorical))
    position = F.element_at(
        F.create_map(*[x for c, i in order.items() for x in (F.lit(c), F.lit(i))]), F.col("column")
    )
    sizes = idx.groupBy("column").agg((F.count(F.lit(1)) - 1).alias("width"))
    sizes = sizes.withColumn("position", position)
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumn(
        "offset", F.coalesce(F.sum("width").over(before), F.lit(0)) + F.lit(len(spec.numeric))
    )
    slots = (
        idx.join(sizes, "column")
        .where(F.col("value_index") < F.col("width"))
        .select(
            (F.col("offset") + F.col("value_index")).cast("int").alias("slot"),
            F.col("column").alias("source"),
            "value",
        )
    )
    return numbers.unionByName(slots)


def feature_pipeline(spec: FeatureSpec, max_categories: int = 4, p: float = 1.0) -> Pipeline:
    """The unfitted chain of indexers, encoder, assembler, slot indexer and normaliser."""
    indexed = list(spec.categorical) + [spec.label]
    return Pipeline(
        stages=[
            StringIndexer(
                inputCols=indexed,
                outputCols=[spec.index_col(c) for c in indexed],
                stringOrderType="frequencyDesc",
                handleInvalid="error",
            ),
            OneHotEncoder(
                inputCols=[spec.index_col(c) for c in spec.categorical],
                outputCols=[spec.vector_col(c) for c in spec.categorical],
                dropLast=True,
            ),
            VectorAssembler(
                inputCols=list(spec.numeric) + [spec.vector_col(c) for c in spec.categorical],
                outputCol=FEATURES,
            ),
            VectorIndexer(
                inputCol=FEATURES,
                outputCol=INDEXED,
                maxCategories=max_categories,
                handleInvalid="keep",
            ),
            Normalizer(inputCol=INDEXED, outputCol=NORMALIZED, p=p),
        ]
    )


def fit_features(
    valid: DataFrame, spec: FeatureSpec, max_categories: int = 4, p: float = 1.0
) -> PipelineModel:
    """Fit the feature chain on valid rows (each id once)."""
    numeric_as_double = valid.select(
        spec.id_col,
        *[F.col(c).cast("double").alias(c) for c in spec.numeric],
        *spec.categorical,
        spec.label,
    )
    return feature_pipeline(spec, max_categories, p).fit(numeric_as_double)


def prepare_input(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """The columns the fitted chain reads, numbers as doubles; other columns are kept."""
    return df.select(
        *[F.col(c).cast("double").alias(c) if c in spec.numeric else F.col(c) for c in df.columns]
    )


def transform(model: PipelineModel, df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Apply a fitted chain to rows carrying the spec's columns."""
    return model.transform(prepare_input(df, spec))


def string_indexer(model: PipelineModel):
    return model.stages[0]


def vector_indexer(model: PipelineModel):
    return model.stages[3]


def normalizer(model: PipelineModel):
    return model.stages[4]


def fitted_values(model: PipelineModel, spec: FeatureSpec) -> dict[str, list[str]]:
    """Category and label values known to a fitted chain, in index order."""
    indexed = list(spec.categorical) + [spec.label]
    return dict(zip(indexed, [list(v) for v in string_indexer(model).labelsArray]))


def fitted_labels(model: PipelineModel, spec: FeatureSpec) -> list[str]:
    """Label values in index order: position i is the text of class index i."""
    return fitted_values(model, spec)[spec.label]


def slot_recoding(model: PipelineModel) -> list[tuple[int, float, float]]:
    """(slot, value, slot_index) of every slot the fitted slot indexer treats as categorical."""
    maps = vector_indexer(model).categoryMaps
    return sorted(
        (int(slot), float(value), float(index))
        for slot, mapping in maps.items()
        for value, index in mapping.items()
    )


def as_arrays(df: DataFrame, *columns: str) -> DataFrame:
    """Replace vector columns by dense ``array<double>`` columns."""
    return df.select(
        *[vector_to_array(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns]
    )
