"""Feed reading and judging, checked against Python's own JSON parser."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import re
from collections import Counter

import duckdb
import pytest

from pantau.plans import feed
from pantau.schemas import FACT_COLUMNS, FEED_RECORDS_SCHEMA
from pantau.sources.feed import judge_lines, parse_lines

_INT = re.compile(r"\s*[+-]?\d+\s*")
_LIMITS = {"bulan": 2**31, "tahun": 2**31, "debitur": 2**63}


def good_by_python(record) -> bool:
    """The rule for a good line, written independently with the json module."""
    if record is None:
        return False
    try:
        obj = json.loads(record)
    except ValueError:
        return False
    if not isinstance(obj, dict):
        return False
    for key in ("bulan", "tahun", "debitur", "penyaluran"):
        value = obj.get(key)
        if value is None:
            continue
        text = value if isinstance(value, str) else json.dumps(value)
        if text.strip() == "":
            continue
        if key == "penyaluran":
            try:
                d = decimal.Decimal(text.strip())
            except decimal.InvalidOperation:
                return False
            if not d.is_finite() or d != d.quantize(decimal.Decimal("0.01")) or abs(d) >= 10**18:
                return False
        elif not _INT.fullmatch(text) or not -_LIMITS[key] <= int(text) < _LIMITS[key]:
            return False
    return True


def _records(root):
    return duckdb.connect().execute(
        f"SELECT fetch_id, page_no, line_no, record FROM '{root}/feed_records.parquet'"
    ).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_good_and_bad_lines_match_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    records = _records(root)
    good = Counter((f, p, n) for f, p, n, r in records if good_by_python(r))
    bad = Counter((f, p, n) for f, p, n, r in records if not good_by_python(r))
    conformed = feed.conform_feed_records(spark, root)
    assert Counter(tuple(r) for r in conformed.select("fetch_id", "page_no", "line_no")
                   .collect()) == good
    quarantined = feed.quarantine_feed_records(spark, root)
    assert Counter(tuple(r) for r in quarantined.select("fetch_id", "page_no", "line_no")
                   .collect()) == bad
    assert quarantined.where("reason IS NULL").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validate_feed_counts(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    per_fetch = Counter()
    good = Counter()
    for f, _, _, r in _records(root):
        per_fetch[f] += 1
        good[f] += good_by_python(r)
    fetches = duckdb.connect().execute(
        f"SELECT fetch_id, reply FROM '{root}/feed_fetches.parquet'").fetchall()
    got = {r["fetch_id"]: r for r in feed.validate_feed(spark, root).collect()}
    assert set(got) == {f for f, _ in fetches}
    for fid, reply in fetches:
        row = got[fid]
        assert (row["lines"], row["good_lines"]) == (per_fetch[fid], good[fid])
        assert row["lines"] == row["good_lines"] + row["bad_lines"]
        expected = ("failed" if reply not in (None, "[]") else
                    "empty" if reply == "[]" or good[fid] == 0 else "ok")
        assert row["verdict"] == expected


def test_conformed_values_equal_python_values(spark, sf001):
    records = {(f, p, n): r for f, p, n, r in _records(sf001)}
    for row in feed.conform_feed_records(spark, sf001).collect():
        obj = json.loads(records[(row["fetch_id"], row["page_no"], row["line_no"])],
                         parse_float=decimal.Decimal)
        for c in FACT_COLUMNS:
            value = obj.get(c)
            if c in ("bulan", "tahun", "debitur"):
                expected = None if value in (None, "") else int(value)
            elif c == "penyaluran":
                expected = None if value in (None, "") else decimal.Decimal(str(value))
            else:
                expected = value if value is None or isinstance(value, str) else json.dumps(value)
            assert row[c] == expected, (c, row[c], expected)


def test_fetch_choice_takes_the_last_request(spark, sf001):
    rows = {(r["cod"], r["req_year"]): r for r in feed.feed_fetch_choice(spark, sf001).collect()}
    fetches = duckdb.connect().execute(
        f"SELECT cod, req_year, fetch_id, requested_at FROM '{sf001}/feed_fetches.parquet'"
    ).fetchall()
    for key in {(c, y) for c, y, _, _ in fetches}:
        same = [(t, f) for c, y, f, t in fetches if (c, y) == key]
        assert rows[key]["attempts"] == len(same)
        assert rows[key]["chosen_fetch_id"] == max(same)[1]


def test_read_feed_keeps_unreadable_lines_whole(spark):
    # Made-up landed lines: a good one, a truncated one, bare text and a NULL.
    t = dt.datetime(2026, 12, 31)
    rows = [(1, 0, 0, t, '{"bulan":7,"jk":"L","tahun":"2026","extra":{"a":1}}'),
            (1, 0, 1, t, '{"bulan":9,"debitur":13,"link'), (1, 0, 2, t, "NOK"),
            (1, 0, 3, t, None), (1, 0, 4, t, "[1, 2]"), (1, 0, 5, t, '{"bulan":"Des"}')]
    parsed = {r["line_no"]: r for r in parse_lines(
        spark.createDataFrame(rows, FEED_RECORDS_SCHEMA)).collect()}
    assert (parsed[0]["bulan"], parsed[0]["tahun"], parsed[0]["corrupt_record"]) == \
        ("7", "2026", None)
    assert parsed[1]["corrupt_record"] == rows[1][4] and parsed[1]["bulan"] is None
    assert parsed[2]["corrupt_record"] == "NOK"
    assert parsed[3]["corrupt_record"] is None and parsed[3]["bulan"] is None
    assert parsed[4]["corrupt_record"] == "[1, 2]"
    judged = {r["line_no"]: r["good"] for r in judge_lines(
        spark.createDataFrame(rows, FEED_RECORDS_SCHEMA)).collect()}
    assert judged == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False}


def _chosen_fetch(root, cod, year):
    rows = duckdb.connect().execute(
        f"SELECT fetch_id, requested_at FROM '{root}/feed_fetches.parquet' "
        f"WHERE cod = DATE '{cod}' AND req_year = {year}").fetchall()
    return max(rows, key=lambda r: (r[1], r[0]))[0]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_read_feed_matches_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    fid = _chosen_fetch(root, "2026-12-31", 2026)
    expected = Counter()
    for f, p, n, r in _records(root):
        if f != fid:
            continue
        try:
            obj = json.loads(r) if r is not None else None
        except ValueError:
            obj = None
        if isinstance(obj, dict):
            fields = tuple(None if obj.get(c) is None else
                           obj[c] if isinstance(obj[c], str) else json.dumps(obj[c])
                           for c in FACT_COLUMNS)
            expected[(f, p, n) + fields + (None,)] += 1
        else:
            expected[(f, p, n) + (None,) * len(FACT_COLUMNS) + (r,)] += 1
    got = Counter(tuple(r) for r in feed.read_feed(spark, root, "2026-12-31").collect())
    assert got == expected


def test_refresh_current_matches_python(spark, sf001, work):
    from pantau.jobs.ingest import run_refresh_current
    fid = _chosen_fetch(sf001, "2026-12-31", 2026)
    expected = Counter()
    for f, _, _, r in _records(sf001):
        if f == fid and good_by_python(r):
            obj = json.loads(r)
            expected[(obj.get("jk"), obj.get("provinsi"),
                      None if obj.get("debitur") in (None, "") else int(obj["debitur"]))] += 1
    table = run_refresh_current(spark, sf001, "2026-12-31", warehouse=work)
    got = Counter(tuple(r) for r in table.select("jk", "provinsi", "debitur").collect())
    assert got == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_disbursement_matches_python(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    fetches = duckdb.connect().execute(
        f"SELECT fetch_id, cod, req_year, requested_at, reply FROM '{root}/feed_fetches.parquet'"
    ).fetchall()
    sums = {}
    for f, _, _, r in _records(root):
        if good_by_python(r):
            obj = json.loads(r)
            n, d = sums.get(f, (0, 0))
            deb = obj.get("debitur")
            sums[f] = (n + 1, d + (0 if deb in (None, "") else int(deb)))
    chosen = {}
    for f, cod, year, at, reply in fetches:
        if (cod, year) not in chosen or (at, f) > chosen[(cod, year)][:2]:
            chosen[(cod, year)] = (at, f, reply)
    expected = {}
    for year in {y for _, y in chosen}:
        previous = None
        for cod in sorted(c for c, y in chosen if y == year):
            _, f, reply = chosen[(cod, year)]
            if reply is not None or f not in sums:
                continue
            n, d = sums[f]
            expected[(year, cod)] = (f, n, d, d if previous is None else d - previous)
            previous = d
    got = {(r["req_year"], r["cod"]): (r["fetch_id"], r["lines"], r["debitur"],
                                       r["debitur_change"])
           for r in feed.daily_disbursement(spark, root).collect()}
    assert got == expected


def test_odd_lines_are_read_as_json_says(spark):
    from pantau.sources.feed import parse_lines
    lines = [  # made up for the test
        '{"bulan":7}{"bulan":8}', '{"bulan":7} xx}', "{'bulan':7}", '{"bulan":7},{"bulan":8}',
        '\t{"penyaluran":1.50}\r', '{"penyaluran": 1E3 }', '{"penyaluran":123456789012345678.91}',
        '{"sektor":"a \\"bulan\\":5, b","bulan":6}', '[1]', '{"bulan":7', '{}']
    got = parse_lines(spark.createDataFrame([(r,) for r in lines], "record string")).collect()

    def expected(line):
        try:
            value = json.loads(line, parse_float=str, parse_int=str)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    for row in got:
        value = expected(row["record"])
        assert (row["corrupt_record"] is None) == (value is not None), row["record"]
        assert {c: row[c] for c in FACT_COLUMNS if row[c] is not None} == (value or {})
