"""Column-oriented JSON scoring requests to typed rows, with reasons for rejects.

A request payload is ``{"data": {feature: [v1, ..., vn], ...}}``: one array per
feature, all of one length.  Parsing is JVM-side: ``from_json`` into a map of
raw JSON text per feature (Spark re-serialises each value compactly), then
typed ``from_json`` per array.  The first applicable reason wins, in this order:

    malformed_json, no_data, missing_feature, ragged, empty, null_element, wrong_type

An object that gives one name twice is malformed, as its value would be open to choice.

Valid requests are exploded to one row per record with ``arrays_zip`` and
``posexplode``; each request is handled on its own, so the work is a per-row
projection plus an explode, with no shuffle beyond removing resent copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlab.functions.columns import select_where

REASONS = ("malformed_json", "no_data", "missing_feature", "ragged", "empty", "null_element", "wrong_type")


JSON_TYPES = {"int": "array<int>", "bigint": "array<bigint>", "double": "array<double>", "string": "array<string>"}


def _all(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def _any(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def check_requests(requests: DataFrame, features: list[tuple[str, str]], payload: str = "payload",
          wrapper: str = "data") -> DataFrame:
    """Add ``reason`` (null for a valid request) and ``_typed_<feature>`` arrays.

    ``features`` lists (name, type) with type int, bigint, double or string.
    The checks run as a chain of projections, each adding a few columns, so
    every intermediate value is computed once per request.
    """
    names = [n for n, _ in features]
    base = list(requests.columns)
    step1 = requests.select(
        *base,
        # Within brackets, text after the value or a second value gives no or several elements.
        F.try_parse_json(F.concat(F.lit("["), F.col(payload), F.lit("]"))).alias("_json"),
        F.from_json(F.col(payload), "map<string,string>")[wrapper].alias("_data"),
    ).select(
        *base,
        F.coalesce(F.size(F.try_variant_get("_json", "$", "array<variant>")) == 1, F.lit(False)).alias("_parses"),
        F.try_variant_get("_json", f"$[0].{wrapper}", "variant").alias("_json"),
        "_data",
    )
    step2 = step1.select(
        *base, "_parses",
        F.when(F.schema_of_variant("_json").startswith("OBJECT"), F.from_json(F.col("_data"), "map<string,string>")).alias(
            "_feats"),
        *[F.schema_of_variant(F.try_variant_get("_json", f"$.{n}", "variant")).alias(f"_type_{n}") for n in names],
    )
    types = [f"_type_{n}" for n in names]
    step3 = step2.select(*base, "_parses", *types, F.col("_feats").isNotNull().alias("_has_data"),
                         *[F.col("_feats")[n].alias(f"_raw_{n}") for n in names])
    step4 = step3.select(
        *base, "_parses", "_has_data", *types, *[f"_raw_{n}" for n in names],
        *[F.json_array_length(F.col(f"_raw_{n}")).alias(f"_len_{n}") for n in names],
        *[F.from_json(F.col(f"_raw_{n}"), "array<string>").alias(f"_txt_{n}") for n in names],
        *[F.from_json(F.col(f"_raw_{n}"), JSON_TYPES[t]).alias(f"_typed_{n}") for n, t in features],
    )
    wrong = []
    for n, t in features:
        raw = F.col(f"_raw_{n}")
        if t == "string":
            wrong.append(F.col(f"_type_{n}") != "ARRAY<STRING>")
        else:
            wrong.append(raw.contains('"') | F.col(f"_typed_{n}").isNull())
    first = F.col(f"_len_{names[0]}")
    step5 = step4.select(
        *base, "_parses", "_has_data", *[f"_typed_{n}" for n in names],
        _any([F.col(f"_raw_{n}").isNull() | ~F.coalesce(F.col(f"_type_{n}").startswith("ARRAY"), F.lit(False)) for n in names]).alias("_missing"),
        _any([F.col(f"_len_{n}") != first for n in names]).alias("_ragged"),
        (first == 0).alias("_empty"),
        _any([F.coalesce(F.exists(F.col(f"_txt_{n}"), lambda x: x.isNull()), F.lit(False))
              for n in names]).alias("_null_element"),
        _any(wrong).alias("_wrong_type"),
    )
    reason = (
        F.when(~F.col("_parses"), F.lit("malformed_json"))
        .when(~F.col("_has_data"), F.lit("no_data"))
        .when(F.col("_missing"), F.lit("missing_feature"))
        .when(F.col("_ragged"), F.lit("ragged"))
        .when(F.col("_empty"), F.lit("empty"))
        .when(F.col("_null_element"), F.lit("null_element"))
        .when(F.coalesce(F.col("_wrong_type"), F.lit(True)), F.lit("wrong_type"))
    )
    checked_requests = step5.withColumn("reason", reason)
    return checked_requests.select(
        *base, "reason",
        *[F.when(F.col("reason").isNull(), F.col(f"_typed_{n}")).alias(f"_typed_{n}") for n in names],
    )


def explode_records(checked_requests: DataFrame, features: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    """One row per record of each valid request: ``keep`` columns, position and features.

    Rejected requests explode an empty (null) array instead of being filtered:
    a filter on ``reason`` would be pushed below the projections that compute
    it and repeat all of the JSON parsing inside the filter.
    """
    zipped = F.arrays_zip(*[F.col(f"_typed_{n}").alias(n) for n, _ in features])
    records = F.when(F.col("reason").isNull(), zipped)
    exploded = checked_requests.select(*keep, F.posexplode(records).alias("position", "r"))
    return exploded.select(*keep, F.col("position").cast("int"), *[F.col(f"r.{n}").alias(n) for n, _ in features])


def decode_requests(requests: DataFrame, features: list[tuple[str, str]], key: str = "request_id",
                    also: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of every valid request, each resent request once; columns named in ``also`` stay on them."""
    checked_requests = check_requests(requests.dropDuplicates([key]), features)
    return explode_records(checked_requests, features, [key, *also])


def rejected_requests(requests: DataFrame, features: list[tuple[str, str]], key: str = "request_id",
                      extra: list[str] = ("channel",)) -> DataFrame:
    """One row per distinct invalid request: key, extra columns and the first reason."""
    checked_requests = check_requests(requests.dropDuplicates([key]), features)
    return only_rejected(checked_requests, [key, *extra])


def only_rejected(checked_requests: DataFrame, keep: list[str]) -> DataFrame:
    """Rejected requests with their reason (see :func:`select_where`)."""
    return select_where(checked_requests, F.col("reason").isNotNull(), [*keep, "reason"])
