"""Request decoding agrees with a plain-Python reading of the same rules."""

from __future__ import annotations

import json

import pytest

from churnlab.plans import catalog
from churnlab.sources.requests import decode_requests, rejected_requests
from churnlab.spec import CUSTOMER_SPEC, feature_types
from tests.conftest import tables_dir

FEATURES = feature_types(CUSTOMER_SPEC)


def python_reason(payload: str):
    try:
        doc = json.loads(payload)
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, dict) or not isinstance(doc.get("data"), dict):
        return "no_data"
    data = doc["data"]
    arrays = []
    for name, _ in FEATURES:
        if not isinstance(data.get(name), list):
            return "missing_feature"
        arrays.append(data[name])
    if len({len(a) for a in arrays}) > 1:
        return "ragged"
    if len(arrays[0]) == 0:
        return "empty"
    if any(v is None for a in arrays for v in a):
        return "null_element"
    for (name, dtype), values in zip(FEATURES, arrays):
        for v in values:
            if isinstance(v, bool):
                return "wrong_type"
            if dtype == "int" and not (isinstance(v, int) and -2**31 <= v < 2**31):
                return "wrong_type"
            if dtype == "double" and not isinstance(v, (int, float)):
                return "wrong_type"
            if dtype == "string" and not isinstance(v, str):
                return "wrong_type"
    return None


# Made-up payloads covering each reason and the accepted odd forms.
ODD_PAYLOADS = [
    '{"data": {"CreditScore": [1, 2',
    '[1, 2]',
    '{"Data": {}}',
    '{"data": [1]}',
    '{"data": null}',
]


def _full(**over):
    base = {"CreditScore": [600, 700], "Geography": ["Françe", "Spain"], "Gender": ["Male", "F"],
            "Age": [30, 41.5], "Tenure": [1, 2], "Balance": [0.0, 1e3], "NumOfProducts": [1, 2],
            "HasCrCard": [3, 1.0], "IsActiveMember": [0.0, 1], "EstimatedSalary": [1.5, 2]}
    base.update(over)
    return base


def _payload(data) -> str:
    body = ", ".join(f'"{k}": {json.dumps(v) if not isinstance(v, str) else v}' for k, v in data.items())
    return '{"data": {' + body + '}}'


ODD_PAYLOADS += [
    _payload(_full()),
    _payload(_full(Tenure=[1])),
    _payload({k: [] for k in _full()}),
    _payload(_full(Age=[None, 2.0])),
    _payload(_full(CreditScore=["600", 700])),
    _payload(_full(Gender=["Male", 5])),
    _payload(_full(Tenure=[1.0, 2])),
    _payload(_full(Extra=[1, 2])),
    _payload({k: v for k, v in _full().items() if k != "Balance"}),
    '{\n  "data": {\n' + _payload(_full())[10:].replace(", ", ",\n    "),
]


def test_odd_requests_match_python(spark):
    rows = [(i, "web_portal", p) for i, p in enumerate(ODD_PAYLOADS)]
    df = spark.createDataFrame(rows, "request_id bigint, channel string, payload string")
    got = {r["request_id"]: r["reason"] for r in rejected_requests(df, FEATURES).collect()}
    want = {i: python_reason(p) for i, p in enumerate(ODD_PAYLOADS) if python_reason(p)}
    assert got == want
    decoded = decode_requests(df, FEATURES).collect()
    valid_ids = {i for i, p in enumerate(ODD_PAYLOADS) if python_reason(p) is None}
    assert {r["request_id"] for r in decoded} == valid_ids
    first = [r for r in decoded if r["request_id"] == 5 and r["position"] == 0][0]
    assert first["Geography"] == "Françe" and first["HasCrCard"] == 3.0 and first["Age"] == 30.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_requests_match_python(spark, scale):
    df = spark.read.parquet(f"{tables_dir(scale)}/score_requests.parquet")
    payloads = {r["request_id"]: r["payload"] for r in df.select("request_id", "payload").collect()}
    want = {k: python_reason(p) for k, p in payloads.items()}
    got = {r["request_id"]: r["reason"] for r in catalog.request_rejects(spark, tables_dir(scale)).collect()}
    assert got == {k: v for k, v in want.items() if v}
    decoded = catalog.request_decode(spark, tables_dir(scale))
    counts = {r["request_id"]: r["n"] for r in decoded.groupBy("request_id").count().withColumnRenamed("count", "n").collect()}
    expected = {k: len(json.loads(payloads[k])["data"]["CreditScore"]) for k, v in want.items() if v is None}
    assert counts == expected


def test_payloads_are_decoded_strictly(spark):
    # Payloads made up for this test.
    features = [("Age", "double"), ("Geography", "string")]
    cases = {
        '{"data": {"Age": [1], "Geography": ["\U0001f600 é"]}}': None,
        '{"data": {"Age": [1], "Geography": ["a"]}} x': "malformed_json",
        '{"data": {"Age": [1], "Geography": ["a"]}}{}': "malformed_json",
        "{'data': {'Age': [1], 'Geography': ['a']}}": "malformed_json",
        '{"data": {"Age": [1], "Geography": ["a"], "x": 1, "x": 2}}': "malformed_json",
        '{"data": "{\\"Age\\": [1], \\"Geography\\": [\\"a\\"]}"}': "no_data",
        '{"data": {"Age": "[1]", "Geography": ["a"]}}': "missing_feature",
        '{"data": {"Age": [1], "Geography": [2]}}': "wrong_type",
    }
    from churnlab.sources.requests import check_requests

    got = check_requests(spark.createDataFrame([(p,) for p in cases], "payload string"), features).collect()
    assert {r["payload"]: r["reason"] for r in got} == cases
