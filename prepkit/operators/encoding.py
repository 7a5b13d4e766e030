"""Feature encoding with MLlib: category indexing, one-hot, scaling and vector assembly.

Slot order of the assembled vector: scaled numerical columns, binary columns as stored, then
one-hot blocks of the categorical columns (each level indexed by descending frequency, ties
alphabetical, the last index dropped).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import MinMaxScaler, OneHotEncoder, StandardScaler, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepkit.functions.random import uniform_draw
from prepkit.operators.correlation import complete_rows


@dataclass(frozen=True)
class FeatureSpec:
    """The three column roles of a feature vector."""

    categorical: tuple = ()
    numerical: tuple = ()
    binary: tuple = ()

    @property
    def columns(self) -> list[str]:
        """All raw predictor columns, in slot order of their blocks."""
        return list(self.numerical) + list(self.binary) + list(self.categorical)


def _idx(c: str) -> str:
    return f"__idx_{c}"


def _ohe(c: str) -> str:
    return f"__ohe_{c}"


NUM_VEC = "__numerical"
NUM_SCALED = "__numerical_scaled"


def feature_pipeline(spec: FeatureSpec, scaling: str = "standard", features_col: str = "features",
                     handle_invalid: str = "error") -> Pipeline:
    """An unfitted pipeline that turns the raw predictors into one ``features`` vector.

    ``scaling`` is 'standard' ((x - mean) / sample stddev, 0 for a constant column) or 'minmax'
    ((x - min) / (max - min), 0.5 for a constant column). Stages of an empty role are omitted.
    ``handle_invalid`` is passed to the indexer; 'keep' adds a slot for unseen levels.
    """
    stages = []
    inputs = []
    cats = list(spec.categorical)
    if spec.numerical:
        stages.append(VectorAssembler(inputCols=list(spec.numerical), outputCol=NUM_VEC, handleInvalid="error"))
        if scaling == "standard":
            stages.append(StandardScaler(inputCol=NUM_VEC, outputCol=NUM_SCALED, withMean=True, withStd=True))
        elif scaling == "minmax":
            stages.append(MinMaxScaler(inputCol=NUM_VEC, outputCol=NUM_SCALED))
        else:
            raise ValueError("scaling must be 'standard' or 'minmax'")
        inputs.append(NUM_SCALED)
    inputs.extend(spec.binary)
    if cats:
        stages.append(
            StringIndexer(
                inputCols=cats,
                outputCols=[_idx(c) for c in cats],
                stringOrderType="frequencyDesc",
                handleInvalid=handle_invalid,
            )
        )
        stages.append(OneHotEncoder(inputCols=[_idx(c) for c in cats], outputCols=[_ohe(c) for c in cats], dropLast=True))
        inputs.extend(_ohe(c) for c in cats)
    stages.append(VectorAssembler(inputCols=inputs, outputCol=features_col, handleInvalid="error"))
    return Pipeline(stages=stages)


def intermediate_columns(spec: FeatureSpec) -> list[str]:
    cols = [NUM_VEC, NUM_SCALED] if spec.numerical else []
    for c in spec.categorical:
        cols += [_idx(c), _ohe(c)]
    return cols


def encode(model: PipelineModel, df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Apply a fitted feature pipeline and drop its intermediate columns."""
    return model.transform(df).drop(*intermediate_columns(spec))


def encode_rows(model: PipelineModel, df: DataFrame, spec: FeatureSpec, unseen: str = "error",
                missing: str = "error") -> DataFrame:
    """Apply a fitted feature pipeline.

    ``unseen`` says what a categorical level absent at fitting time does: 'error' raises,
    'as_last_level' encodes it like the dropped last level (all zeros in its one-hot block), so
    every row keeps a vector of the fitted width. ``missing='keep'`` lets rows with missing
    predictors through with NaN slots instead of raising; callers mask their scores.
    """
    if unseen not in ("error", "as_last_level") or missing not in ("error", "keep"):
        raise ValueError("unseen must be 'error' or 'as_last_level', missing 'error' or 'keep'")
    levels = category_levels(model, spec)
    out = df
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel) and (unseen == "as_last_level" or missing == "keep"):
            out = stage.copy({stage.handleInvalid: "keep"}).transform(out)
            out = out.withColumns(
                {_idx(c): F.least(F.col(_idx(c)), F.lit(float(len(levels[c]) - 1))) for c in spec.categorical}
            )
        elif isinstance(stage, VectorAssembler) and missing == "keep":
            out = stage.copy({stage.handleInvalid: "keep"}).transform(out)
        else:
            out = stage.transform(out)
    return out.drop(*intermediate_columns(spec))


def category_levels(model: PipelineModel, spec: FeatureSpec) -> dict[str, list[str]]:
    """The fitted levels of each categorical column, in index order."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return dict(zip(spec.categorical, stage.labelsArray))
    return {}


def slot_names(model: PipelineModel, spec: FeatureSpec) -> list[str]:
    """Names of the vector slots in order: ``<col>`` and ``<col>=<level>``.

    Taken from the spec and the fitted levels rather than from the assembler's attribute
    metadata, whose grouping by attribute type need not follow slot order.
    """
    names = list(spec.numerical) + list(spec.binary)
    levels = category_levels(model, spec)
    for c in spec.categorical:
        names += [f"{c}={lv}" for lv in levels[c][:-1]]
    return names


def named_slots(spark, model: PipelineModel, spec: FeatureSpec) -> DataFrame:
    """``(slot, name)`` for every slot of the fitted vector."""
    schema = T.StructType([T.StructField("slot", T.IntegerType(), False), T.StructField("name", T.StringType(), False)])
    return spark.createDataFrame(list(enumerate(slot_names(model, spec))), schema)


def named_features(df: DataFrame, model: PipelineModel, spec: FeatureSpec, col: str = "features", keep=()) -> DataFrame:
    """The vector as one column per slot, each named after its source column or level."""
    arr = vector_to_array(F.col(col), "float64")
    return df.select(*keep, *[arr[i].alias(name) for i, name in enumerate(slot_names(model, spec))])


def usable_rows(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Rows with every predictor present (no NULL, no NaN in doubles)."""
    return complete_rows(df, spec.columns)


def split_column(key: str, weights=(0.8, 0.2), seed: int = 2021, names=("train", "test")):
    """A repeatable split label from a hash of ``key``: the same key always lands in the same
    part, whatever the partitioning or row order."""
    total = float(sum(weights))
    u = uniform_draw("split", seed, F.col(key))
    edges = []
    acc = 0.0
    for w in weights[:-1]:
        acc += w / total
        edges.append(acc)
    expr = F.lit(names[-1])
    for edge, name in reversed(list(zip(edges, names))):
        expr = F.when(u < F.lit(edge), F.lit(name)).otherwise(expr)
    return expr


def split_and_prepare(df: DataFrame, spec: FeatureSpec, key: str, weights=(0.8, 0.2), seed: int = 2021,
                      scaling: str = "standard"):
    """Split rows by a hash of ``key``, fit the feature pipeline on train only, encode both.

    Returns ``(train, test, fitted_pipeline)``; the test part is encoded with train's means,
    deviations and level indexes, and a level absent from train is encoded like its column's
    dropped last level.
    """
    labelled = df.withColumn("split", split_column(key, weights, seed))
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    model = feature_pipeline(spec, scaling).fit(train)
    return encode(model, train, spec), encode_rows(model, test, spec, unseen="as_last_level"), model


def known_levels(df: DataFrame, model: PipelineModel, spec: FeatureSpec):
    """A condition that is true where every categorical value was seen when fitting."""
    cond = F.lit(True)
    for c, levels in category_levels(model, spec).items():
        cond = cond & F.col(c).isin(levels)
    return cond
