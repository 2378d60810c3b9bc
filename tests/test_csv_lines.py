"""Landed CSV lines: the Spark parser against a plain-Python reading of the same rules."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from plantwatch import jobs
from plantwatch.schema import EXPORT_COLUMNS, EXPORT_HEADER
from plantwatch.sources.tables import read_csv_lines

BOM = "﻿"


def py_split(line: str) -> list[str]:
    """Character-by-character state machine for the field rules."""
    fields, cur, quoted, i = [], [], False, 0
    while i < len(line):
        ch = line[i]
        if quoted:
            if ch == '"':
                if i + 1 < len(line) and line[i + 1] == '"':
                    cur.append('"')
                    i += 1
                else:
                    quoted = False
            else:
                cur.append(ch)
        elif ch == '"':
            quoted = True
        elif ch == ",":
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
        i += 1
    fields.append("".join(cur))
    return fields


def py_cell(cell, kind):
    if cell is None or cell == "":
        return None
    if kind == "string":
        return cell
    if kind == "int":
        if re.fullmatch(r"[+-]?[0-9]+", cell) and -(2**31) <= int(cell) < 2**31:
            return int(cell)
        return None
    if kind == "double":
        if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", cell):
            return float(cell)
        return None
    if kind == "date":
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", cell):
            try:
                return dt.date.fromisoformat(cell)
            except ValueError:
                return None
        return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?", cell)
    if not m:
        return None
    try:
        return dt.datetime(*[int(g) if g else 0 for g in m.groups()])
    except ValueError:
        return None


def py_scan(rows):
    out = {}
    for file_path, line_no, line in rows:
        if line_no == 1 or re.fullmatch(r"\s*", line):
            continue
        fields = py_split(line)
        first = fields[0][1:] if fields[0].startswith(BOM) else fields[0]
        if first == EXPORT_HEADER[0]:
            continue
        vals = []
        for i, (_, _, dtype) in enumerate(EXPORT_COLUMNS):
            cell = fields[i] if i < len(fields) else None
            vals.append(py_cell(cell, dtype.simpleString()))
        out[(file_path, line_no)] = tuple(vals)
    return out


@pytest.mark.parametrize("which", ["odd_dir", "medium_dir"])
def test_inferred_types_and_late_rows_run(spark, request, which):
    d = request.getfixturevalue(which)
    inf = jobs.csv_scan_inferred(spark, d).collect()
    assert [r.position for r in inf] == list(range(1, 28))
    late = jobs.late_row_counts(spark, d).collect()
    assert sum(r.data_lines for r in late) == jobs.csv_scan_typed(spark, d).count()


def _py_kind(cell):
    """Narrowest accepted type of one non-empty cell."""
    if re.fullmatch(r"[+-]?[0-9]+", cell):
        v = int(cell)
        if -(2**31) <= v < 2**31:
            return "int"
        if -(2**63) <= v < 2**63:
            return "bigint"
        return "double"
    if py_cell(cell, "double") is not None:
        return "double"
    if py_cell(cell, "date") is not None:
        return "date"
    if py_cell(cell, "timestamp") is not None:
        return "timestamp"
    return "string"


def _merge(kinds):
    if not kinds:
        return "string"
    if kinds <= {"int"}:
        return "int"
    if kinds <= {"int", "bigint"}:
        return "bigint"
    if kinds <= {"int", "bigint", "double"}:
        return "double"
    if kinds <= {"date"}:
        return "date"
    if kinds <= {"date", "timestamp"}:
        return "timestamp"
    return "string"


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_inferred_types_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    rows = read_csv_lines(spark, d).collect()
    kinds = [set() for _ in range(27)]
    first = min((r for r in rows if r.line_no == 1), key=lambda r: (r.landed_at, r.file_path))
    for r in rows:
        if r.line_no == 1 or re.fullmatch(r"\s*", r.line):
            continue
        fields = py_split(r.line)
        head = fields[0][1:] if fields[0].startswith(BOM) else fields[0]
        if head == EXPORT_HEADER[0]:
            continue
        for i, cell in enumerate(fields[:27]):
            if cell != "":
                kinds[i].add(_py_kind(cell))
    header = py_split(first.line[1:] if first.line.startswith(BOM) else first.line)
    want = [(i + 1, header[i] if i < len(header) else None, _merge(kinds[i])) for i in range(27)]
    got = [(r.position, r.column_name, r.inferred_type) for r in jobs.csv_scan_inferred(spark, d).collect()]
    assert got == want


def test_export_files_round_trip(spark, small_dir, tmp_path):
    from collections import Counter

    from plantwatch.sources.tables import read_export_files, read_observations

    obs = read_observations(spark, small_dir)
    out = str(tmp_path / "export")
    (obs.toDF(*EXPORT_HEADER).write.option("header", True)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .csv(out))
    back = read_export_files(spark, out)
    assert back.columns == obs.columns
    left, right = Counter(map(tuple, back.collect())), Counter(map(tuple, obs.collect()))
    assert sum(left.values()) == sum(right.values())
    # empty strings are written as "" and read back as NULL; nothing else may change
    assert all("" in row for row in (right - left)), left - right


def _data_rows(rows):
    for r in rows:
        if r.line_no == 1 or re.fullmatch(r"\s*", r.line):
            continue
        fields = py_split(r.line)
        head = fields[0][1:] if fields[0].startswith(BOM) else fields[0]
        if head == EXPORT_HEADER[0]:
            continue
        yield r, fields


@pytest.mark.parametrize("which", ["odd_dir", "small_dir"])
def test_line_checks_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    rows = read_csv_lines(spark, d).collect()
    names = [c[1] for c in EXPORT_COLUMNS]
    kinds = [c[2].simpleString() for c in EXPORT_COLUMNS]

    want_bad = {}
    for r, fields in _data_rows(rows):
        bad = [names[i] for i in range(27)
               if i < len(fields) and fields[i] != "" and py_cell(fields[i], kinds[i]) is None]
        if len(fields) != 27 or bad:
            want_bad[(r.file_path, r.line_no)] = (
                len(fields), "field_count" if len(fields) != 27 else "bad_value", bad)
    got_bad = {(r.file_path, r.line_no): (r.field_count, r.problem, r.bad_fields)
               for r in jobs.csv_malformed_lines(spark, d).collect()}
    assert got_bad == want_bad

    want_hdr = {}
    for f in {r.file_path for r in rows}:
        header = next((r.line for r in rows if r.file_path == f and r.line_no == 1), None)
        bom = header is not None and header.startswith(BOM)
        names_h = (header[1:] if bom else header).split(",") if header is not None else []
        diff = [i + 1 for i in range(max(27, len(names_h)))
                if i >= 27 or i >= len(names_h) or names_h[i] != EXPORT_HEADER[i]]
        want_hdr[f] = (bom, not diff, diff)
    got_hdr = {r.file_path: (r.has_bom, r.header_ok, r.differing_positions)
               for r in jobs.csv_header_check(spark, d).collect()}
    assert got_hdr == want_hdr

    late = {}
    for r, fields in _data_rows(rows):
        ts = py_cell(fields[1] if len(fields) > 1 else None, "timestamp")
        landed = r.landed_at
        day = landed.date()
        n, lt, un = late.get(day, (0, 0, 0))
        is_late = ts is not None and (landed - ts).total_seconds() > 86400
        late[day] = (n + 1, lt + int(is_late), un + int(ts is None))
    got_late = {r.landing_date: (r.data_lines, r.late_lines, r.unparsed_time_lines)
                for r in jobs.late_row_counts(spark, d).collect()}
    assert got_late == late


@pytest.mark.parametrize("which", ["odd_dir", "medium_dir"])
def test_repeated_files_match_brute_force(spark, request, which):
    d = request.getfixturevalue(which)
    content, landed = {}, {}
    for r in read_csv_lines(spark, d).collect():
        content.setdefault(r.file_path, {})[r.line_no] = r.line
        landed[r.file_path] = min(landed.get(r.file_path, r.landed_at), r.landed_at)
    first, want = {}, set()
    for f in sorted(content, key=lambda f: (landed[f], f)):
        key = tuple(sorted(content[f].items()))
        if key in first:
            want.add((f, first[key], len(content[f])))
        else:
            first[key] = f
    got = {(r.file_path, r.same_as, r.lines) for r in jobs.repeated_landing_files(spark, d).collect()}
    assert got == want


def test_upsert_job_matches_brute_force(spark, odd_dir):
    rows = read_csv_lines(spark, odd_dir).collect()
    latest = {}
    for r, fields in sorted(_data_rows(rows), key=lambda x: (x[0].landed_at, x[0].file_path, x[0].line_no)):
        sensor = py_cell(fields[0], "string")
        ts = py_cell(fields[1] if len(fields) > 1 else None, "timestamp")
        if sensor is None or ts is None:
            continue
        temp = py_cell(fields[4] if len(fields) > 4 else None, "int")
        latest[(sensor, ts)] = (r.file_path, temp)
    got = {(r.sensor_id, r.timestamp): r.temperature_c for r in jobs.latest_observation_upsert(spark, odd_dir).collect()}
    assert got == {k: v[1] for k, v in latest.items()}
