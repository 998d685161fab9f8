"""Log-archive queries against a brute-force Python reading of the same lines."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from pyspark.sql import functions as F

from helpers import bag, spark_rows
from kestrel.operators import logs as lg
from kestrel.plans import ingest
from kestrel.sources.warehouse import Warehouse

NON_BLANK = re.compile(r"[^ \t\r\n\x0b\x0c]")
TS_TEXT = re.compile(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?")
DAY = re.compile(r"(\d{4})/(\d{2})/(\d{2})/[^/]*$")
MEMBERS = ["path", "owner_id", "acc_id", "elapsed", "method", "query", "key_id", "correspondent"]


class Raw(str):
    """A number kept as written."""


def _no_constants(text):
    raise ValueError(text)


def load_json(text):
    return json.loads(text, parse_float=Raw, parse_int=Raw, parse_constant=_no_constants)


def as_text(value):
    if value is None:
        return None
    if isinstance(value, Raw):
        return str(value)
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"))


def as_json(value):
    if isinstance(value, Raw):
        return str(value)
    return json.dumps(value, separators=(",", ":"))


def parse_ts(text):
    if not TS_TEXT.fullmatch(text):
        return "bad"
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    try:
        return dt.datetime.strptime(text, fmt)
    except ValueError:
        return "bad"


def parse_line(line):
    parts = line.split("\t")
    if len(parts) != 3:
        return "fields", None
    ts = None if parts[0] == "" else parse_ts(parts[0])
    if ts == "bad":
        return "timestamp", None
    doc = None
    if parts[2] != "":
        try:
            doc = load_json(parts[2])
        except ValueError:
            return "json", None
    return None, (ts, parts[1] or None, parts[2] or None, doc)


def archive_day(file):
    m = DAY.search(file)
    return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3))) if m else None


class Archive:
    def __init__(self, folder):
        con = duckdb.connect()
        self.lines = con.execute(f"select file, line_no, line from '{folder}/log_lines.parquet'").fetchall()
        marks = [r[0] for r in con.execute(f"select ts from '{folder}/log_checkpoints.parquet'").fetchall()]
        self.mark = max([m for m in marks if m is not None], default=None)
        self.parsed = {}
        for file, no, line in self.lines:
            blank = not NON_BLANK.search(line)
            self.parsed[(file, no)] = (blank,) + ((None, None) if blank else parse_line(line))
        self.bad_files = {k[0] for k, v in self.parsed.items() if v[1] is not None}
        days = {archive_day(f) for f, _, _ in self.lines}
        newest = max(days)
        mark_day = self.mark.date() if self.mark else None
        self.pending = {d for d in days if d < newest and (mark_day is None or d > mark_day)}
        self.days = days

    def valid(self):
        for (file, no), (blank, reason, parsed) in self.parsed.items():
            if not blank and reason is None:
                yield file, no, parsed

    def request(self, parsed):
        ts, _, _, doc = parsed
        obj = doc if isinstance(doc, dict) else {}
        row = [as_text(obj.get(m)) for m in MEMBERS]
        body = None if "body" not in obj or obj["body"] == "" else as_json(obj["body"])
        return row + [body, ts, as_text(obj.get("env"))]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def archive(request, data_root):
    folder = str(data_root / request.param)
    return folder, Archive(folder)


def _norm_body(rows, body_index):
    out = []
    for row in rows:
        row = list(row)
        if row[body_index] is not None:
            row[body_index] = json.dumps(load_json(row[body_index]), sort_keys=True)
        out.append(tuple(row))
    return out


def test_read_log_lines(spark, archive):
    folder, ref = archive
    want = [(f, n, line) for f, n, line in ref.lines if NON_BLANK.search(line)]
    assert bag(spark_rows(ingest.read_log_lines(spark, folder))) == bag(want)


def test_parse_log_lines(spark, archive):
    folder, ref = archive
    want = []
    for (file, no), (blank, reason, parsed) in ref.parsed.items():
        if blank:
            continue
        if reason is None:
            ts, kind, b, _ = parsed
            want.append((file, no, ts, kind, b, True))
        else:
            want.append((file, no, None, None, None, False))
    assert bag(spark_rows(ingest.parse_log_lines(spark, folder))) == bag(want)


def test_invalid_lines_and_rejected_files(spark, archive):
    folder, ref = archive
    text = {(f, n): line for f, n, line in ref.lines}
    want = [(f, n, text[(f, n)], v[1]) for (f, n), v in ref.parsed.items() if v[1] is not None]
    assert bag(spark_rows(ingest.invalid_log_lines(spark, folder))) == bag(want)
    per_file = defaultdict(list)
    for f, n, _, _ in want:
        per_file[f].append(n)
    files = [(f, archive_day(f), len(ns), min(ns)) for f, ns in per_file.items()]
    assert bag(spark_rows(ingest.rejected_log_files(spark, folder))) == bag(files)


def test_extract_http_fields(spark, archive):
    folder, ref = archive
    want = [(f, n, *ref.request(p)) for f, n, p in ref.valid() if f not in ref.bad_files]
    got = spark_rows(ingest.extract_http_fields(spark, folder))
    assert bag(_norm_body(got, 10)) == bag(_norm_body(want, 10))


def test_log_file_report(spark, archive):
    folder, ref = archive
    stats = defaultdict(Counter)
    for (file, no), (blank, reason, parsed) in ref.parsed.items():
        s = stats[file]
        s["lines"] += 1
        s["blank"] += blank
        s["bad"] += reason is not None
        if not blank and reason is None and parsed[0] is not None:
            day = archive_day(file)
            s["early"] += parsed[0].date() < day
            s["future"] += parsed[0].date() > day
    want = [(f, archive_day(f), s["lines"], s["blank"], s["bad"], s["bad"] == 0, s["early"], s["future"])
            for f, s in stats.items()]
    assert bag(spark_rows(ingest.log_file_report(spark, folder))) == bag(want)


def test_pending_days_mark_and_ingest(spark, archive):
    folder, ref = archive
    assert bag(spark_rows(ingest.pending_log_days(spark, folder))) == bag((d,) for d in ref.pending)
    staged = [(f, n, p) for f, n, p in ref.valid() if archive_day(f) in ref.pending and f not in ref.bad_files]
    mark = max((p[0] for _, _, p in staged if p[0] is not None), default=None)
    assert spark_rows(ingest.log_high_water_mark(spark, folder)) == [(mark,)]
    requests = [ref.request(p) for _, _, p in staged]
    broker = [tuple(r) for r in requests if r[0] is not None and "brokerapi" in r[0]]
    got = spark_rows(ingest.ingest_logs(spark, folder))
    assert bag(_norm_body(got, 8)) == bag(_norm_body(broker, 8))


def test_ingest_day_report_and_stranded_days(spark, archive):
    folder, ref = archive
    files_by_day = defaultdict(set)
    for f, _, _ in ref.lines:
        files_by_day[archive_day(f)].add(f)
    staged = Counter()
    broker = Counter()
    for f, _, p in ref.valid():
        if f in ref.bad_files:
            continue
        staged[archive_day(f)] += 1
        path = ref.request(p)[0]
        broker[archive_day(f)] += path is not None and "brokerapi" in path
    want = [(d, len(files_by_day[d]), len(files_by_day[d] & ref.bad_files), staged[d], broker[d])
            for d in ref.pending]
    assert bag(spark_rows(ingest.ingest_day_report(spark, folder))) == bag(want)
    marks = [p[0] for f, _, p in ref.valid()
             if archive_day(f) in ref.pending and f not in ref.bad_files and p[0] is not None]
    new_mark = max(marks, default=None)
    prev = ref.mark.date() if ref.mark else None
    non_blank = Counter(archive_day(f) for (f, _), v in ref.parsed.items() if not v[0])
    stranded = [] if new_mark is None else [
        (d, non_blank[d]) for d in ref.days
        if d not in ref.pending and (prev is None or d > prev) and d <= new_mark.date()]
    assert bag(spark_rows(ingest.stranded_log_days(spark, folder))) == bag(stranded)


def test_rebuilt_history_holds_each_valid_line_once(spark, archive, scratch):
    folder, ref = archive
    text = {(f, n): line for f, n, line in ref.lines}
    read = ref.days - {max(ref.days)}
    distinct = {text[f, n]: p for f, n, p in ref.valid() if archive_day(f) in read}
    want = [tuple(r) for r in map(ref.request, distinct.values()) if r[0] is not None and "brokerapi" in r[0]]
    got = bag(_norm_body(spark_rows(ingest.rebuild_request_history(spark, folder, scratch)), 8))
    assert got == bag(_norm_body(want, 8))
    store = Warehouse(spark, scratch)
    invalid = [(f, n, text[f, n], v[1]) for (f, n), v in ref.parsed.items() if v[1] is not None and archive_day(f) in read]
    assert bag(spark_rows(store.read("invalid_lines"))) == bag(invalid)
    lines = spark.read.parquet(f"{folder}/log_lines.parquet")
    # The next load has nothing to read until another day has landed.
    assert lg.pending_days(lines, store.read("log_checkpoints")).count() == 0
    # Shipping a file again under another name, on another day, changes nothing.
    file = min(f for f, n, p in ref.valid() if "brokerapi" in text[f, n])
    other = f"logs/broker/{sorted(read)[-1]:%Y/%m/%d}/again.log.gz"
    more = lines.unionByName(lines.where(F.col("file") == file).withColumn("file", F.lit(other)))
    assert bag(_norm_body(spark_rows(ingest.rebuild_requests(more, store)), 8)) == got


def test_numbers_stay_as_written_at_any_depth(spark):
    """Made-up documents with numbers that a parser would print in another form."""
    members = {"path": '"/a 1.50"', "owner_id": '{"a":1.10,"b":[1E5,-0,"2.50 \\"3.10"]}', "acc_id": "12345678901234567890", "elapsed": "1.8e+05",
               "method": "-0", "query": "[0.10]", "key_id": "null", "correspondent": '"7.0"', "body": '{"q":1.10}', "env": "7"}
    line = "2024-01-01 00:00:00\thttp\t{" + ", ".join(f'"{k}" : {v}' for k, v in members.items()) + "}"
    lines = spark.createDataFrame([("x/2024/01/01/a.gz", 1, line)], "file string, line_no bigint, line string")
    got = lg.request_fields(lg.parse(lines)).first().asDict()
    want = {k: v[1:-1] if v[0] == '"' else None if v == "null" else v for k, v in members.items()}
    assert {k: got[k] for k in want} == want
