"""Category encoding: frequency-ranked codes, one-hot blocks and the assembled vector.

Vocabularies are counted with a distributed ``groupBy`` (partial aggregation, so a
hot category costs nothing extra) and only the distinct categories, which the
model has to carry anyway, reach the driver.  The fitted encoders are stock Spark
ML stages (``StringIndexerModel``, ``OneHotEncoderModel``, ``VectorAssembler``)
kept in one ``PipelineModel`` so they save and load together with the model.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlab.spec import FeatureSpec


@dataclass(frozen=True)
class Vocabulary:
    """Categories of each category column, in code order, with their row counts."""

    categories: dict[str, tuple[tuple[str, int], ...]]

    def labels(self, column: str) -> list[str]:
        return [v for v, _ in self.categories[column]]

    def size(self, column: str) -> int:
        return len(self.categories[column])

    def block_size(self, column: str) -> int:
        """Slots of the column's one-hot block: k - 1, the last category being all zeros."""
        return max(self.size(column) - 1, 0)


def category_counts(df: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """(column_name, category, row_count) over the non-null values of each column.

    Values are compared exactly, so case, spaces and Unicode form all matter.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("category")) for c in columns])
        ).alias("kv")
    ).select("kv.column_name", "kv.category")
    return stacked.where(F.col("category").isNotNull()).groupBy("column_name", "category").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def fit_vocabulary(df: DataFrame, columns: list[str] | tuple[str, ...]) -> Vocabulary:
    """Codes 0..k-1 by falling row count, ties by value in code-point order."""
    rows = category_counts(df, columns).collect()
    per_column: dict[str, list[tuple[str, int]]] = {c: [] for c in columns}
    for r in rows:
        per_column[r["column_name"]].append((r["category"], int(r["row_count"])))
    ordered = {c: tuple(sorted(v, key=lambda t: (-t[1], t[0]))) for c, v in per_column.items()}
    return Vocabulary(ordered)


def vocabulary_table(spark: SparkSession, vocabulary: Vocabulary) -> DataFrame:
    """(column_name, category, code, row_count, indicator_slot) for every category."""
    rows = []
    for column, cats in vocabulary.categories.items():
        k = len(cats)
        for code, (value, count) in enumerate(cats):
            rows.append((column, value, code, count, code if code < k - 1 else None))
    return spark.createDataFrame(
        rows, "column_name string, category string, code int, row_count bigint, indicator_slot int"
    )


def vocabulary_of(unit: PipelineModel) -> Vocabulary:
    """The vocabulary held by the indexers of a fitted unit (counts are not stored, so 0)."""
    found = {}
    for stage in unit.stages:
        if isinstance(stage, StringIndexerModel):
            found[stage.getInputCol()] = tuple((v, 0) for v in stage.labels)
    return Vocabulary(found)


def build_encoder(df: DataFrame, spec: FeatureSpec, vocabulary: Vocabulary) -> PipelineModel:
    """Index, one-hot and assemble stages for ``spec``, fitted from ``vocabulary``.

    Invalid input (null, NaN or an unseen category) is an error in every stage;
    callers validate rows first and route failures to a reject output.
    """
    stages = []
    cats = list(spec.categorical)
    if cats:
        # One indexer per column: a multi-column indexer pads shorter vocabularies.
        indexers = [
            StringIndexerModel.from_labels(
                vocabulary.labels(c), inputCol=c, outputCol=spec.code_col(c), handleInvalid="error"
            )
            for c in cats
        ]
        # An empty frame with the category columns carries the schema the
        # encoder needs; the one-hot fit then reads the indexers' metadata only.
        indexed = df.sparkSession.createDataFrame([], df.select(*cats).schema)
        for indexer in indexers:
            indexed = indexer.transform(indexed)
        onehot = OneHotEncoder(
            inputCols=[spec.code_col(c) for c in cats],
            outputCols=[spec.onehot_col(c) for c in cats],
            dropLast=True,
            handleInvalid="error",
        ).fit(indexed)
        stages += [*indexers, onehot]
    assembler = VectorAssembler(inputCols=spec.assembler_inputs(), outputCol="features", handleInvalid="error")
    stages.append(assembler)
    return PipelineModel(stages=stages)


def slot_sources(spec: FeatureSpec, vocabulary: Vocabulary) -> list[tuple[str, str]]:
    """(slot name, source column) for every slot of the assembled vector, in order."""
    slots = []
    for c in spec.features:
        if c in spec.categorical:
            for value in vocabulary.labels(c)[: vocabulary.block_size(c)]:
                slots.append((f"{c}={value}", c))
        else:
            slots.append((c, c))
    return slots


def slot_names_from_metadata(df: DataFrame, column: str = "features") -> list[str]:
    """Slot names as recorded in the vector column's ML attribute metadata."""
    meta = df.schema[column].metadata.get("ml_attr", {})
    names: dict[int, str] = {}
    for group in meta.get("attrs", {}).values():
        for attr in group:
            names[attr["idx"]] = attr.get("name", str(attr["idx"]))
    return [names[i] for i in sorted(names)]


def as_arrays(df: DataFrame, spec: FeatureSpec, keep: list[str]) -> DataFrame:
    """Encoded rows with vectors turned into arrays of doubles, for output."""
    cols = [F.col(c) for c in keep]
    for c in spec.categorical:
        cols.append(F.col(spec.code_col(c)))
        cols.append(vector_to_array(spec.onehot_col(c)).alias(spec.onehot_col(c)))
    cols.append(vector_to_array("features").alias("features"))
    return df.select(*cols)
