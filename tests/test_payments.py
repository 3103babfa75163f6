"""Payment jobs against plain Python over the same tables."""

import datetime as dt
import os
import re
from collections import defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from dropline.operators.rewrites import resubmitted_records
from dropline.streaming import jobs
from dropline.streaming import monitors as MON

BOM = b"\xef\xbb\xbf"
FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


def table(data_dir, folder, name):
    return pq.read_table(os.path.join(data_dir, folder, f"{name}.parquet")).to_pylist()


def lines_of(content):
    body = (content or b"").removeprefix(BOM)
    found = re.split(rb"\r\n|\r|\n", body)
    return found[:-1] if found[-1] == b"" else found


def files_of(data_dir, folder, zones=None):
    return [f for f in table(data_dir, folder, "drop_files") if not f["is_dir"] and not f["file_name"].startswith(("_", "."))
            and not f["file_name"].endswith("._COPYING_") and (zones is None or f["zone"] in zones)]


def record(line):
    """The fields of a record, or None."""
    b = line.rstrip(b" ")
    if len(b) != 97 or not b.isascii():
        return None
    s = b.decode()
    if s[0] not in "DR" or not re.fullmatch(r"\d{10}", s[1:11]) or not re.fullmatch(r"\d{17}\.\d\d", s[21:41]) or not re.fullmatch(r"\d{10}", s[87:]):
        return None
    try:
        day = dt.datetime.strptime(s[41:51], "%Y-%m-%d").date() if re.fullmatch(r"\d{4}-\d\d-\d\d", s[41:51]) else None
    except ValueError:
        day = None
    return day and (s[0], s[1:11], s[13:20].rstrip(" "), s[20].rstrip(" "), Decimal(s[21:41]), day, s[82:87].rstrip(" "), s[87:])


def reference(value):
    ref = value[87:97]
    return ref.decode() if re.fullmatch(rb"[0-9]{10}", ref) and ref != b"0" * 10 else None


def exchange(data_dir, folder):
    """Requests and responses by reference, in order of time."""
    found = {"bank_outbound": defaultdict(list), "bank_responses": defaultdict(list)}
    rows = {(m["topic"], m["topic_partition"], m["msg_offset"]): m for m in table(data_dir, folder, "bank_exchange")}
    for m in sorted(rows.values(), key=lambda m: (m["msg_time"], m["topic_partition"], m["msg_offset"])):
        if reference(m["msg_value"]):
            found[m["topic"]][reference(m["msg_value"])].append(m)
    return found["bank_outbound"], found["bank_responses"]


def behind(messages):
    """Every response without a reference compared with every request, byte by byte."""
    places = [*range(1, 20), *range(21, 87)]
    requests = {m["msg_value"] for m in messages if m["topic"] == "bank_outbound"}
    found = {}
    for m in messages:
        if m["topic"] == "bank_responses" and not reference(m["msg_value"]):
            fits = [r for r in requests if all(r[k:k + 1] == m["msg_value"][k:k + 1] for k in places if k < len(m["msg_value"]))]
            found[m["topic_partition"], m["msg_offset"]] = len(fits), fits[0] if len(fits) == 1 else None
    return found


def behind_rows(df):
    rows = df.collect()
    found = {(r.topic_partition, r.msg_offset): (r.candidates, r.request and bytes(r.request)) for r in rows}
    assert len(found) == len(rows)
    return found


def resubmitted(files):
    """Every version compared with every earlier one."""
    files = [(f, {line.rstrip(b" ") for line in lines_of(f["content"])} - {b""}) for f in sorted(files, key=lambda f: (f["modified_at"], f["file_id"]))]
    rows = set()
    for k, (f, own) in enumerate(files):
        others = [(g, held & own) for g, held in files[:k] if g["zone"] == f["zone"] and g["file_name"] != f["file_name"] and held & own]
        if others:
            rows.add((f["file_id"], f["zone"], f["file_name"], len(own), len(set().union(*(held for _, held in others))), others[0][0]["file_id"]))
    return rows


def test_resubmission_with_a_line_that_every_file_has(spark):
    """Made-up files that share one line, some under one name, in two zones."""
    start = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    files = [{"file_id": k, "zone": "ab"[k % 2], "file_name": f"f{k * 7 % 5}", "modified_at": start + dt.timedelta(hours=k * 5 % 11), "content": b"common\n\xff %d\n" % (k // 4)} for k in range(30)]
    df = spark.createDataFrame([tuple(f.values()) for f in files], "file_id long, zone string, file_name string, modified_at timestamp, content binary")
    assert {tuple(r) for r in resubmitted_records(df).collect()} == resubmitted(files)


def overdue(messages):
    sent, answered = {}, defaultdict(list)
    for topic, value, at in messages:
        ref = reference(value)
        if ref and topic == "bank_outbound":
            sent[ref] = min(at, sent.get(ref, at))
        elif ref:
            answered[ref].append(at)
    now, day = max(at for _, _, at in messages), dt.timedelta(hours=24)
    return {(ref, at) for ref, at in sent.items() if at + day <= now and not any(a <= at + day for a in answered[ref])}


@FOLDERS
def test_overdue_requests(spark, data_dir, folder):
    rows = jobs.overdue_requests_stream(spark, os.path.join(data_dir, folder)).collect()
    assert {(r.reference, r.sent_at.astimezone(dt.timezone.utc)) for r in rows} == overdue([(m["topic"], m["msg_value"], m["msg_time"]) for m in table(data_dir, folder, "bank_exchange")])


@pytest.mark.parametrize("order", ["msg_time", "rand(3)"])
def test_overdue_requests_in_any_order_across_restarts(spark, data_dir, order, tmp_path):
    """Messages arrive in three parts, with a restart after each."""
    rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", "bank_exchange.parquet")).withColumn("part", F.ntile(3).over(Window.orderBy(F.expr(order)))).cache()
    seen = []
    for part in (1, 2, 3):
        new = rows.where(F.col("part") == part).drop("part")
        new.write.mode("append").parquet(str(tmp_path / "in"))
        seen += [(m.topic, bytes(m.msg_value), m.msg_time) for m in new.collect()]
        MON.overdue_requests_stream(spark.readStream.schema(new.schema).parquet(str(tmp_path / "in")), str(tmp_path / "out")).awaitTermination()
        found = MON.overdue_requests(MON.read_rows(spark, str(tmp_path / "out"), MON.OVERDUE_STATE)).collect()
        assert {tuple(r) for r in found} == overdue(seen)
