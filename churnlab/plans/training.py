"""Training: validate, split, encode, fit and evaluate on the holdout.

The flow is lazy DataFrame plans end to end.  Validation and the split are
per-row expressions (no shuffle).  The vocabulary is one grouped count over the
training rows.  Encoding and scoring are per-row JVM expressions.  Only the GBT
fit and the AUC shuffle, and the fit persists its own input.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlab.functions.columns import first_failure
from churnlab.operators.boosting import DEFAULT_PARAMS, add_scores, fit_gbt, gbt_of, in_small_tasks
from churnlab.operators.encoding import Vocabulary, build_encoder, fit_vocabulary
from churnlab.operators.evaluation import auc_by_group
from churnlab.operators.split import with_side
from churnlab.operators.table import rename_label
from churnlab.sources.tables import ensure_checkpoint_dir
from churnlab.spec import FeatureSpec


def validity(df: DataFrame, spec: FeatureSpec) -> tuple:
    """(column_name, reason) of the first problem of a labelled row, null when valid.

    Features are checked in declared order (null, then NaN); then the label must
    be 0 or 1, and the key, which decides the side of the split, not null.
    """
    name, reason = first_failure(df, spec.features)
    label = F.col(spec.target)
    name = name.when(label.isNull(), F.lit(spec.target)).when(~label.isin(0, 1), F.lit(spec.target))
    reason = reason.when(label.isNull(), F.lit("null")).when(~label.isin(0, 1), F.lit("bad_label"))
    key = F.col(spec.key).isNull()
    return name.when(key, F.lit(spec.key)), reason.when(key, F.lit("null"))


def known_categories(spec: FeatureSpec, vocabulary: Vocabulary) -> dict:
    """Membership test of each category column against the fitted vocabulary."""
    return {c: F.col(c).isin(vocabulary.labels(c)) for c in spec.categorical}


@dataclass
class PreparedData:
    """Labelled rows checked, split and encoded, with the fitted encoder."""

    spec: FeatureSpec
    vocabulary: Vocabulary
    encoder: PipelineModel
    labelled: DataFrame      # all rows: key, features, label, side and reject_column/reject_reason
    train: DataFrame         # valid training rows, encoded
    holdout: DataFrame       # valid holdout rows with known categories, encoded
    params: dict = field(default_factory=dict)

    @property
    def rejects(self) -> DataFrame:
        return self.labelled.where(F.col("reject_reason").isNotNull())

    def counts(self) -> dict:
        """Training, holdout, positive and rejected row counts in one pass."""
        t = self.spec.target
        row = self.labelled.agg(
            F.count(F.when(F.col("reject_reason").isNull() & (F.col("side") == "train"), 1)).alias("train_rows"),
            F.count(F.when(F.col("reject_reason").isNull() & (F.col("side") == "holdout"), 1)).alias("holdout_rows"),
            F.count(F.when(F.col("reject_reason").isNull() & (F.col("side") == "holdout") & (F.col(t) == 1), 1)).alias(
                "holdout_positives"
            ),
            F.count(F.when(F.col("reject_reason").isNotNull(), 1)).alias("rejected_rows"),
        ).first()
        return row.asDict()


def checked_rows(df: DataFrame, spec: FeatureSpec, holdout_percent: int = 10, also: tuple[str, ...] = ()) -> DataFrame:
    """Key, features and label of every row, its side of the split, and why it is rejected, if it is."""
    labelled = rename_label(df, spec.label, spec.target) if spec.label_alias else df
    name, reason = validity(labelled, spec)
    checked = with_side(labelled, spec.key, holdout_percent)
    return checked.select(
        spec.key, *also, *spec.features, spec.target, "side", name.alias("reject_column"), reason.alias("reject_reason")
    )


def training_rows(checked: DataFrame) -> DataFrame:
    """The valid training rows of :func:`checked_rows`."""
    return checked.where(F.col("reject_reason").isNull() & (F.col("side") == "train"))


def prepare(df: DataFrame, spec: FeatureSpec, holdout_percent: int = 10, encode_all: bool = False,
            read_once: bool = False, also: tuple[str, ...] = ()) -> PreparedData:
    """Validate, split by key hash, fit the encoders and encode.

    Encoders are fitted on training rows, and holdout rows whose category never
    occurs there are rejected with reason ``unseen``.  With ``encode_all`` they are
    fitted on all valid rows, so none is.  Repeated rows are kept as they are.
    ``read_once`` writes the checked rows to the checkpoint folder, so that the many
    passes of a training run don't each read and check the source again; a large part of
    the source is dealt over several tasks first (see :func:`in_small_tasks`).  Columns named
    in ``also`` stay on the rows.
    """
    checked = checked_rows(in_small_tasks(df) if read_once else df, spec, holdout_percent, also)
    if read_once:
        ensure_checkpoint_dir(df.sparkSession)
        checked = checked.checkpoint()
    valid_train = training_rows(checked)
    encoded_rows = checked.where(F.col("reject_reason").isNull()) if encode_all else valid_train
    vocabulary = fit_vocabulary(encoded_rows, list(spec.categorical))

    unseen_name, unseen_reason = first_failure(checked, spec.categorical, known_categories(spec, vocabulary))
    is_holdout_valid = F.col("reject_reason").isNull() & (F.col("side") == "holdout")
    labelled_all = checked.withColumn(
        "reject_column", F.when(is_holdout_valid, unseen_name).otherwise(F.col("reject_column"))
    ).withColumn("reject_reason", F.when(is_holdout_valid, unseen_reason).otherwise(F.col("reject_reason")))

    encoder = build_encoder(df, spec, vocabulary)
    keep = [spec.key, *also, *spec.features, spec.target]
    train = encoder.transform(valid_train.select(*keep))
    holdout_rows = labelled_all.where(F.col("reject_reason").isNull() & (F.col("side") == "holdout"))
    holdout = encoder.transform(holdout_rows.select(*keep))
    return PreparedData(spec, vocabulary, encoder, labelled_all, train, holdout)


def fit_unit(prepared: PreparedData, **params) -> PipelineModel:
    """Encoder stages and a fitted GBT as one ``PipelineModel`` (the scoring unit)."""
    settings = {**DEFAULT_PARAMS, **params}
    model = fit_gbt(prepared.train, prepared.spec.target, **settings)
    return PipelineModel(stages=[*prepared.encoder.stages, model])


def fit_rows(rows: DataFrame, spec: FeatureSpec, **params) -> PipelineModel:
    """A unit fitted on all of ``rows``, which must be valid (see :func:`validity`); none is held out."""
    encoder = build_encoder(rows, spec, fit_vocabulary(rows, list(spec.categorical)))
    model = fit_gbt(encoder.transform(rows), spec.target, **{**DEFAULT_PARAMS, **params})
    return PipelineModel(stages=[*encoder.stages, model])


def encoder_of(unit: PipelineModel) -> PipelineModel:
    """The encoding stages of a unit, without the model."""
    return PipelineModel(stages=[s for s in unit.stages if not isinstance(s, GBTClassificationModel)])


def score_encoded(unit: PipelineModel, encoded: DataFrame, keep: list[str]) -> DataFrame:
    """Score rows that already carry the ``features`` vector with the unit's model."""
    return add_scores(gbt_of(unit).transform(encoded), keep)


def score_raw(unit: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Encode and score raw rows with the whole unit."""
    return add_scores(unit.transform(rows), keep)


def holdout_auc(scored: DataFrame, label: str) -> DataFrame:
    return auc_by_group(scored, "margin", label)
