"""CSV export parsing agrees with a character-by-character Python reader."""

from __future__ import annotations

import math
import re

import pytest

from churnlab.plans import catalog
from churnlab.spec import CUSTOMER_COLUMNS
from tests.conftest import tables_dir

TYPES = dict(CUSTOMER_COLUMNS)
LOWER = {c.lower(): c for c in TYPES}


def split_line(text: str):
    """Fields of one CSV line: quoted fields unquoted, unquoted empty fields None."""
    fields, cur, quoted, in_quotes, i = [], [], False, False, 0
    while i < len(text):
        ch = text[i]
        if in_quotes:
            if ch == '"' and i + 1 < len(text) and text[i + 1] == '"':
                cur.append('"')
                i += 1
            elif ch == '"':
                in_quotes = False
            else:
                cur.append(ch)
        elif ch == '"':
            in_quotes, quoted = True, True
        elif ch == ",":
            fields.append("".join(cur) if (cur or quoted) else None)
            cur, quoted = [], False
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur) if (cur or quoted) else None)
    return fields


def parse_number(text, dtype):
    t = (text or "").strip()
    if t == "":
        return None, False
    if dtype in ("int", "bigint"):
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return None, True
        v = int(t)
        limit = 2**31 if dtype == "int" else 2**63
        return (v, False) if -limit <= v < limit else (None, True)
    if t == "NaN":
        return math.nan, False
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None, True
    return float(t), False


def python_parse(lines):
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, []).append((n, line))
    rows, quarantine = {}, {}
    for f, items in by_file.items():
        items.sort()
        header_text = items[0][1].rstrip("\r") if items[0][0] == 1 else None
        header = [h.strip().lower() for h in split_line(header_text)]
        for n, line in items[1:]:
            text = line[:-1] if line.endswith("\r") else line
            if text.strip() == "" or text == header_text:
                continue
            fields = split_line(text)
            if len(fields) != len(header):
                quarantine[(f, n)] = "field_count"
                continue
            values, bad = {}, False
            for h, v in zip(header, fields):
                col = LOWER[h]
                if TYPES[col] == "string":
                    values[col] = v
                else:
                    values[col], b = parse_number(v, TYPES[col])
                    bad = bad or b
            if bad:
                quarantine[(f, n)] = "bad_number"
            else:
                rows[(f, n)] = tuple(values[c] for c, _ in CUSTOMER_COLUMNS)
    return rows, quarantine


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_csv_matches_python(spark, scale):
    lines = [tuple(r) for r in spark.read.parquet(f"{tables_dir(scale)}/customer_csv.parquet").collect()]
    want_rows, want_quarantine = python_parse(lines)
    got_q = {(r["file_name"], r["line_no"]): r["reason"] for r in catalog.csv_quarantine(spark, tables_dir(scale)).collect()}
    assert got_q == want_quarantine
    got = {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in catalog.csv_ingest_job(spark, tables_dir(scale)).collect()}
    assert got.keys() == want_rows.keys()
    bad = [k for k in got if not all(same(a, b) for a, b in zip(got[k], want_rows[k]))]
    assert not bad, (bad[:3], [got[k] for k in bad[:1]], [want_rows[k] for k in bad[:1]])


def test_made_up_lines(spark):
    # Made-up export lines: reordered header with CR, quoted fields, a repeated header, blanks.
    header = "Surname,id,CustomerID,CreditScore,Geography,Gender,Age,Tenure,Balance,NumOfProducts,HasCrCard,IsActiveMember,EstimatedSalary,Exited"
    lines = [
        ("f.csv", 1, header + "\r"),
        ("f.csv", 2, '"O""Brien, Jr",7,9, 600 ,France,Male,1.5E1,3,NaN,2,1.0,0.0,10.5,1\r'),
        ("f.csv", 3, '"",8,9,600,France,Male,30,3,0,2,1,0,1,0'),
        ("f.csv", 4, header),
        ("f.csv", 5, "   "),
        ("f.csv", 6, ",9,9,n/a,France,Male,30,3,0,2,1,0,1,0"),
        ("f.csv", 7, ",10,9,600,France"),
        ("f.csv", 8, '"11,9,600,France,Male,30,3,0,2,1,0,1,0'),
        ("f.csv", 9, 'A"b,c"d,12,9,600,France,Male,30,3,0,2,1,0,1,0'),
        ("f.csv", 10, 'x,13,9,600,France,Male,30,3,0,2,1,0,1,"0'),
        ("f.csv", 11, '"a""",14,9,600,"","""M""",30,3,0,2,1,0,1,"",'),
        ("f.csv", 12, '"a""",14,9,600,"","""M""",30,3,0,2,1,0,1,""'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    from churnlab.sources.csv_export import ingest

    rows, quarantine = ingest(df, CUSTOMER_COLUMNS)
    got = {r["line_no"]: r for r in rows.collect()}
    want, refused = python_parse(lines)
    assert {("f.csv", n) for n in got} == want.keys() and set(got) == {2, 3, 9, 10, 12}
    assert all(same(a, b) for n, r in got.items() for a, b in zip(tuple(r)[2:], want["f.csv", n]))
    assert got[2]["Surname"] == 'O"Brien, Jr' and got[2]["CreditScore"] == 600 and got[2]["Age"] == 15.0
    assert math.isnan(got[2]["Balance"]) and got[3]["Surname"] == ""
    assert {r["line_no"]: r["reason"] for r in quarantine.collect()} == {n: reason for (_, n), reason in refused.items()}
    assert refused["f.csv", 8] == "field_count"


def python_types(lines):
    by_file = {}
    for f, n, line in lines:
        by_file.setdefault(f, []).append((n, line))
    values, first_header = {}, None
    for f in sorted(by_file):
        items = sorted(by_file[f])
        header_text = items[0][1].rstrip("\r")
        spelt = [h.strip() for h in split_line(header_text)]
        if first_header is None:
            first_header = spelt
        names = [h.lower() for h in spelt]
        for n, line in items[1:]:
            text = line[:-1] if line.endswith("\r") else line
            if text.strip() == "" or text == header_text:
                continue
            fields = split_line(text)
            if len(fields) != len(names):
                continue
            for name, v in zip(names, fields):
                t = (v or "").strip()
                if t:
                    values.setdefault(name, []).append(t)

    def kind(vs):
        if not vs:
            return "string"
        if all(re.fullmatch(r"[+-]?[0-9]+", v) and -2**31 <= int(v) < 2**31 for v in vs):
            return "int"
        if all(re.fullmatch(r"[+-]?[0-9]+", v) and -2**63 <= int(v) < 2**63 for v in vs):
            return "bigint"
        if all(v == "NaN" or re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in vs):
            return "double"
        return "string"

    return {(i + 1, name, kind(values.get(name.lower(), []))) for i, name in enumerate(first_header)}


def test_schema_inference_matches_python(spark):
    lines = [tuple(r) for r in spark.read.parquet(f"{tables_dir('sf0.01')}/customer_csv.parquet").collect()]
    got = {tuple(r) for r in catalog.schema_inference(spark, tables_dir("sf0.01")).collect()}
    assert got == python_types(lines)
    types = {name: t for _, name, t in got}
    assert types["id"] == "bigint" and types["Surname"] == "string" and types["Age"] == "double"


def test_csv_files_read_like_the_line_table(spark, scratch_dir):
    from churnlab.sources.csv_export import read_csv_files

    # Made-up export: a reordered header and quoted surnames with commas and quotes.
    path = f"{scratch_dir}/export"
    import os

    os.makedirs(path, exist_ok=True)
    header = "Surname,id,CustomerId,CreditScore,Geography,Gender,Age,Tenure,Balance,NumOfProducts,HasCrCard,IsActiveMember,EstimatedSalary,Exited"
    lines = [
        header,
        '"O""Brien, Jr",7,9,600,France,Male,15.0,3,1.5E3,2,1.0,0.0,10.5,1',
        "Ekzu,8,9,610,Spain,Female,40.0,3,0,2,1,0,1,0",
    ]
    with open(f"{path}/part-0.csv", "w") as fh:
        fh.write("\n".join(lines) + "\n")
    got = {r["id"]: r for r in read_csv_files(spark, path, CUSTOMER_COLUMNS).collect()}
    assert got[7]["Surname"] == 'O"Brien, Jr' and got[7]["Balance"] == 1500.0 and got[8]["CreditScore"] == 610
    table = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)],
                                  "file_name string, line_no bigint, line string")
    from churnlab.sources.csv_export import ingest

    rows = {r["id"]: tuple(r)[2:] for r in ingest(table, CUSTOMER_COLUMNS)[0].collect()}
    assert rows == {k: tuple(v[c] for c, _ in CUSTOMER_COLUMNS) for k, v in got.items()}
    inferred = dict(read_csv_files(spark, path).dtypes)
    assert inferred["id"] == "int" and inferred["Age"] == "double" and inferred["Surname"] == "string"
