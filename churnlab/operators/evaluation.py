"""Area under the ROC curve, exact or from bounded bins.

Exact AUC is the probability that a random positive scores above a random
negative, ties counting one half:

    AUC = sum over distinct scores s of pos(s) * (neg_below(s) + neg(s) / 2) / (P * N)

Rows are first aggregated by (group, score), so a score held by millions of rows
becomes one row.  The running count ``neg_below`` then needs an order over the
distinct scores; instead of one window over the whole group (one task), scores are
cut into buckets at approximate quantiles of each group's distinct scores.  Bucket totals (at most groups x buckets
rows) are accumulated on a small table and broadcast back, and the running count
inside a bucket is a window over that bucket only.  The per-score counts are
checkpointed (reliably, to ``spark.checkpoint.dir``) because four steps read them.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlab.sources.tables import ensure_checkpoint_dir

DEFAULT_BUCKETS = 1024


def with_every_column(aucs: DataFrame, columns: list[str] | tuple[str, ...]) -> DataFrame:
    """``aucs`` with a row for each of ``columns``; one without scores has no positives or negatives."""
    names = aucs.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(aucs, "column_name", "left").fillna(0, ["positives", "negatives"])


def auc_by_group(df: DataFrame, score: str, label: str, groups: list[str] | tuple[str, ...] = (),
                 buckets: int = DEFAULT_BUCKETS, records: str | None = None) -> DataFrame:
    """Exact AUC per group: (*groups, positives, negatives, auc).

    ``label`` holds 1 for positives and 0 for negatives; other rows are ignored.
    The score must be non-null and not NaN.  ``auc`` is null when a class is absent.
    A row stands for as many records as its column ``records`` says, without it for one.
    """
    groups = list(groups)
    summed = score_ranks(df, score, label, groups, buckets, records).groupBy(*(groups or ["_all"])).agg(
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(F.col("pos").cast("double") * (F.col("neg_below").cast("double") + F.col("neg") / 2.0)).alias("_u"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return summed.select(*groups, F.col("positives").cast("long"), F.col("negatives").cast("long"), auc.alias("auc"))


def score_ranks(df: DataFrame, score: str, label: str, groups: list[str], buckets: int = DEFAULT_BUCKETS,
                records: str | None = None) -> DataFrame:
    """Each group's distinct scores with pos and neg, the rows that have them, and pos_below and neg_below,
    those with a lower score.  Without groups a column ``_all`` stands for them."""
    keys = groups if groups else ["_all"]
    data = df.select(*[F.col(g) for g in groups], F.col(score).cast("double").alias("score"),
                     F.col(label).alias("label"), (F.col(records) if records else F.lit(1)).alias("_records"))
    if not groups:
        data = data.withColumn("_all", F.lit(0))
    data = data.where(F.col("label").isin(0, 1))

    per_score = data.groupBy(*keys, "score").agg(
        F.sum(F.when(F.col("label") == 1, F.col("_records")).otherwise(0)).cast("long").alias("pos"),
        F.sum(F.when(F.col("label") == 0, F.col("_records")).otherwise(0)).cast("long").alias("neg"),
    )
    # The per-score counts feed four steps below; writing them once to the shared
    # checkpoint folder keeps the (possibly costly) scoring plan from running again.
    ensure_checkpoint_dir(per_score.sparkSession)
    per_score = per_score.checkpoint(eager=True)
    # Bucket edges are approximate quantiles of each group's distinct scores
    # (bounded memory), so buckets hold about equally many distinct scores
    # whatever the shape of the score distribution.
    probs = [i / buckets for i in range(1, buckets)]
    if probs:
        edges = per_score.groupBy(*keys).agg(F.percentile_approx("score", probs, 10000).alias("edges"))
        # One row per group, each with buckets - 1 edges.
        bucketed = per_score.join(F.broadcast(edges), keys).withColumn(
            "bucket", count_at_or_below(F.col("edges"), F.col("score"), buckets - 1)
        ).drop("edges")
    else:
        bucketed = per_score.withColumn("bucket", F.lit(0))

    totals = bucketed.groupBy(*keys, "bucket").agg(F.sum("pos").alias("bucket_pos"), F.sum("neg").alias("bucket_neg"))
    before = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "bucket", *[
        F.coalesce(F.sum(f"bucket_{c}").over(before), F.lit(0)).alias(f"{c}_before") for c in ("pos", "neg")])
    # At most (groups x buckets) rows: small enough to broadcast by construction.
    with_offsets = bucketed.join(F.broadcast(offsets), keys + ["bucket"])
    inside = Window.partitionBy(*keys, "bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    return with_offsets.select(*keys, "score", "pos", "neg", *[
        (F.col(f"{c}_before") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"{c}_below") for c in ("pos", "neg")])


def count_at_or_below(edges: Column, value: Column, size: int) -> Column:
    """How many of the sorted ``edges`` are <= ``value``: a binary search in
    ceil(log2(size + 1)) steps, monotone in ``value``."""
    steps = max(1, math.ceil(math.log2(size + 1)))
    start = F.struct(F.lit(0).alias("lo"), F.lit(size).alias("hi"))

    def step(acc, _):
        mid = F.floor((acc["lo"] + acc["hi"]) / 2).cast("int")
        go_right = F.element_at(edges, mid + 1) <= value
        moved = F.when(
            go_right, F.struct((mid + 1).alias("lo"), acc["hi"].alias("hi"))
        ).otherwise(F.struct(acc["lo"].alias("lo"), mid.alias("hi")))
        return F.when(acc["lo"] < acc["hi"], moved).otherwise(acc)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, step)["lo"].cast("int")


def compare_aucs(scored: DataFrame, label: str) -> DataFrame:
    """Whether model b ranks the same records better than model a: a paired test of their AUCs.

    ``scored`` has margin_a, margin_b and a label of 1 (leaver) or 0 (stayer).  A leaver's placement is the
    share of stayers with a lower margin, a stayer's that of leavers with a higher one, ties counting half.
    One row: leavers, stayers, auc_a, auc_b, difference (b - a), std_error, p_value (two-sided, normal).
    What cannot be told, without both classes, with a single record of one or without any spread, is null.
    """
    # Records with the same two margins have the same placements, so they are counted together first.
    ensure_checkpoint_dir(scored.sparkSession)
    alike = scored.groupBy("margin_a", "margin_b", F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
    margins = [F.struct(F.lit(m).alias("model"), F.col(f"margin_{m}").alias("score")) for m in "ab"]
    ranks = score_ranks(scored.select(F.col(label).alias("label"), F.inline(F.array(*margins))), "score", "label", ["model"])
    sizes = {r["label"]: r["n"] for r in alike.groupBy("label").agg(F.sum("n").alias("n")).collect()}
    leavers, stayers = sizes.get(1, 0), sizes.get(0, 0)
    found = (leavers, stayers, None, None, None, None, None)
    if leavers and stayers:
        placement = {1: (F.col("neg_below") + F.col("neg") / 2) / stayers, 0: (leavers - F.col("pos_below") - F.col("pos") / 2) / leavers}
        for m in "ab":
            own = ranks.where(F.col("model") == m).select(
                F.col("score").alias(f"margin_{m}"), *[value.alias(f"{m}_{y}") for y, value in placement.items()])
            alike = alike.join(own, f"margin_{m}")
        a, b = (F.when(F.col("label") == 1, F.col(f"{m}_1")).otherwise(F.col(f"{m}_0")) for m in "ab")
        n, d = F.col("n"), F.col("b") - F.col("a")
        rows = alike.select("label", "n", a.alias("a"), b.alias("b")).groupBy("label").agg(
            *[F.sum(n * x).alias(name) for name, x in (("a", F.col("a")), ("b", F.col("b")), ("d", d), ("dd", d * d))]).collect()
        sums = {r["label"]: r for r in rows}
        auc_a, auc_b = sums[1]["a"] / leavers, sums[1]["b"] / leavers
        error = p_value = None
        if leavers > 1 and stayers > 1:
            spread = [max(0.0, (sums[y]["dd"] - sums[y]["d"] ** 2 / size) / (size - 1)) / size for y, size in ((1, leavers), (0, stayers))]
            error = math.sqrt(sum(spread))
            p_value = math.erfc(abs(auc_b - auc_a) / error / math.sqrt(2)) if error else None
        found = (leavers, stayers, auc_a, auc_b, auc_b - auc_a, error, p_value)
    return scored.sparkSession.createDataFrame([found], "leavers long, stayers long, auc_a double, auc_b double, "
                                               "difference double, std_error double, p_value double")


def binned_auc(df: DataFrame, scores: list[str], label: str, bins: int = 1000,
               relative_error: float = 1e-4) -> DataFrame:
    """AUC of each score column from at most ``bins`` equal-count score bins.

    Bin edges are approximate quantiles (bounded memory).  Rows are counted per
    (column, bin); the curve runs through the bin edges and pairs inside a bin
    count one half.  Returns (column_name, positives, negatives, auc).
    """
    labelled = df.where(F.col(label).isin(0, 1))
    probs = [i / bins for i in range(1, bins)]
    cleaned = labelled.select(
        F.col(label).alias("label"),
        *[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in scores],
    )
    quantiles = cleaned.approxQuantile(scores, probs, relative_error)
    splits = []
    for qs in quantiles:
        inner = sorted({q for q in qs if q is not None}) or [0.0]
        splits.append([float("-inf")] + inner + [float("inf")])
    binned_cols = [f"_bin_{i}" for i in range(len(scores))]
    filled = cleaned.select(
        "label",
        *[F.col(c) for c in scores],
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(f"_v_{i}") for i, c in enumerate(scores)],
    )
    bucketizer = Bucketizer(
        splitsArray=splits, inputCols=[f"_v_{i}" for i in range(len(scores))], outputCols=binned_cols
    )
    binned = bucketizer.transform(filled)
    stacked = binned.select(
        "label",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"), F.col(b).alias("bin"))
                    for c, b in zip(scores, binned_cols)
                ]
            )
        ).alias("s"),
    ).where(F.col("s.v").isNotNull())
    stacked = stacked.select("label", "s.column_name", F.col("s.bin").alias("score"))
    result = auc_by_group(stacked, "score", "label", ["column_name"], buckets=1)
    return result


def lift_table(scored: DataFrame, probability: str, label: str, groups: int = 10) -> DataFrame:
    """Leavers per band of predicted probability, best-scored band first, with lift.

    Band edges are approximate quantiles of the probability (bounded memory), so
    bands hold about equal numbers of rows; rows with equal probability share a
    band.  Columns: band (1 = most likely to leave), customers, leavers,
    leave_rate, capture (cumulative share of all leavers) and lift (leave_rate
    over the overall rate).
    """
    probs = [i / groups for i in range(1, groups)]
    edges = scored.agg(F.percentile_approx(probability, probs, 10000).alias("edges")).withColumn("_one", F.lit(1))
    # One row of edges, joined on a constant key.
    banded = scored.withColumn("_one", F.lit(1)).join(F.broadcast(edges), "_one").select(
        (F.lit(groups) - count_at_or_below(F.col("edges"), F.col(probability), groups - 1)).alias("band"),
        F.col(label).alias("y"),
    )
    counted = banded.groupBy("band").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("y") == 1).cast("long").alias("leavers")
    )
    # At most ``groups`` rows reach these windows.
    everything = Window.partitionBy(F.lit(0))
    upto = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, 0)
    total_leavers = F.sum("leavers").over(everything)
    overall = total_leavers / F.sum("customers").over(everything)
    rate = F.col("leavers") / F.col("customers")
    return counted.select(
        F.col("band").cast("int"), F.col("customers").cast("long"), "leavers", rate.alias("leave_rate"),
        F.when(total_leavers > 0, F.sum("leavers").over(upto) / total_leavers).alias("capture"),
        F.when(overall > 0, rate / overall).alias("lift"),
    )


def confusion_matrix(scored: DataFrame, probability: str, label: str, threshold: float = 0.5) -> DataFrame:
    """One row: true/false positives and negatives at ``threshold``, with precision and recall.

    A row is predicted to leave when its probability is above the threshold.
    One aggregation, combined partially on each partition.
    """
    predicted = F.col(probability) > F.lit(threshold)
    actual = F.col(label) == 1
    counts = scored.where(F.col(label).isin(0, 1)).agg(
        F.count_if(predicted & actual).cast("long").alias("true_positives"),
        F.count_if(predicted & ~actual).cast("long").alias("false_positives"),
        F.count_if(~predicted & ~actual).cast("long").alias("true_negatives"),
        F.count_if(~predicted & actual).cast("long").alias("false_negatives"),
    )
    tp, fp, fn = F.col("true_positives"), F.col("false_positives"), F.col("false_negatives")
    return counts.select(
        F.lit(float(threshold)).alias("threshold"), "*",
        F.when(tp + fp > 0, tp / (tp + fp)).alias("precision"),
        F.when(tp + fn > 0, tp / (tp + fn)).alias("recall"),
    )
