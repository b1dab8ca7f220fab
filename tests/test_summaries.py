"""Summary CSV lines: parsing checks on made-up odd lines, totals, and file round trips."""

import os
import tempfile
import unicodedata

import pytest

from digitspark.operators import summaries as ops
from digitspark.plans.summaries import summary_job
from digitspark.sources import csv_parts

# Made-up summary lines (entities, tags and measures are invented for the test).
LINES = [
    (1, "f1", 0, "\ufeffabc1234567,测X0000A,1,2,3,4,5,6,7,8,9"),
    (2, "f1", 1, "abc1234567,测X0000A,1,1,1,1,1,1,1,1,1\r"),
    (3, "f1", 2, " ABC1234567 , 测X0000A ,１,2,3,4,5,6,7,8,9"),
    (4, "f1", 3, "abc1234567,测X0000A,1,2,3,4,5,6,7,8"),
    (5, "f1", 4, "abc1234567,,1,2,3,4,5,6,7,8,9"),
    (6, "f2", 0, "ab12c34567,测X0000A,1,2,3,4,5,6,7,8,9"),
    (7, "f2", 1, "abc1234567,XX0000A,1,2,3,4,5,6,7,8,9"),
    (8, "f2", 2, "abc1234567,测X0000A,1,2,x,4,5,6,7,8,9"),
    (9, "f2", 3, "abc1234567,测X0000A,1,2,-3,4,5,6,7,8,9"),
    (10, "f2", 4, "zz9999999,山Q1W2E3,10,20,30,40,50,60,70,80,90"),
    (10, "f2", 4, "zz9999999,山Q1W2E3,10,20,30,40,50,60,70,80,90"),
    (11, "f2", 5, "abc1234567,测X0000A,99999999999999999999,2,3,4,5,6,7,8,9"),
]
EXPECTED_REASON = {1: None, 2: None, 3: None, 4: "field_count", 5: "empty_field", 6: "bad_entity",
                   7: "bad_tag", 8: "not_integer", 9: "negative", 10: None, 11: "not_integer"}


def python_parse(line):
    """A plain reading of the parsing rules."""
    line = line[1:] if line.startswith("\ufeff") else line
    line = line[:-1] if line.endswith("\r") else line
    fields = [unicodedata.normalize("NFKC", f).strip() for f in line.split(",")]
    if len(fields) != 11:
        return "field_count", None
    if any(f == "" for f in fields):
        return "empty_field", None
    ent = fields[0].lower()
    i = len(ent) - 7
    if not (i > 0 and ent[:i].isascii() and ent[:i].isalpha() and ent[i:].isascii() and ent[i:].isdigit()):
        return "bad_entity", None
    tag = fields[1]
    if not (len(tag) == 7 and not tag[0].isascii() and tag[1:].isascii() and tag[1:].isalnum()):
        return "bad_tag", None
    nums = []
    for f in fields[2:]:
        body = f[1:] if f.startswith("-") else f
        if not (body.isascii() and body.isdigit()) or not -(2**63) <= int(f) < 2**63:
            return "not_integer", None
        nums.append(int(f))
    if any(x < 0 for x in nums):
        return "negative", None
    return None, (ent, tag, *nums)


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, "line_id BIGINT, file_name STRING, line_no INT, line STRING")


def test_parse_reasons_match_plain_reading(lines):
    got = {r.line_id: r for r in ops.csv_parse(lines).collect()}
    assert len(got) == 11
    for line_id, file_name, line_no, line in LINES:
        reason, fields = python_parse(line)
        assert reason == EXPECTED_REASON[line_id]
        assert got[line_id].reason == reason
        assert got[line_id].valid == (reason is None)
        if fields:
            assert (got[line_id].entity_id, got[line_id].tag) == fields[:2]
            assert [got[line_id][m] for m in ops.MEASURES] == list(fields[2:])


def test_keyed_summary_counts_each_line_once(lines):
    got = {(r.entity_id, r.tag): r for r in ops.keyed_summary(ops.csv_parse(lines)).collect()}
    assert set(got) == {("abc1234567", "测X0000A"), ("zz9999999", "山Q1W2E3")}
    assert got[("abc1234567", "测X0000A")].m1 == 3 and got[("abc1234567", "测X0000A")].m9 == 19
    assert got[("zz9999999", "山Q1W2E3")].m6 == 60


def test_csv_write_round_trip_and_rewrite(spark, lines):
    summary = ops.keyed_summary(ops.csv_parse(lines))
    folder = tempfile.mkdtemp(prefix="csvw-")
    csv_parts.write_csv_parts(summary, folder)
    csv_parts.write_csv_parts(summary, folder)
    back = csv_parts.read_csv_strict(spark, folder, ops.SUMMARY_SCHEMA).drop("file_name")
    assert sorted(back.collect()) == sorted(summary.collect())
    text = "".join(open(os.path.join(folder, f), encoding="utf-8").read() for f in os.listdir(folder) if f.endswith(".csv"))
    assert "zz9999999,山Q1W2E3,10,20,30,40,50,60,70,80,90\n" in text
    assert '"' not in text and "\r" not in text


def test_strict_scan_fails_on_malformed_file(spark):
    folder = tempfile.mkdtemp(prefix="csvs-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("abc1234567,测X0000A,1,2,3,4,5,6,7,8,9\n")
    rows = csv_parts.read_csv_strict(spark, folder, ops.SUMMARY_SCHEMA).collect()
    assert rows[0].file_name == "a.csv" and rows[0].tag == "测X0000A"
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write("abc1234567,测X0000A,1,2,3,4,5,6,7,8\n")
    with pytest.raises(Exception):
        csv_parts.read_csv_strict(spark, folder, ops.SUMMARY_SCHEMA).collect()


def test_summary_job_numbers_lines_and_quarantines(spark):
    base = tempfile.mkdtemp(prefix="csvj-")
    os.makedirs(f"{base}/in")
    by_file = {}
    for line_id, file_name, line_no, line in LINES:
        by_file.setdefault(file_name, {})[line_no] = line
    for name, rows in by_file.items():
        with open(f"{base}/in/{name}.csv", "w", encoding="utf-8", newline="") as f:
            f.write("\n".join(rows[k] for k in sorted(rows)))
    out = summary_job(spark, f"{base}/in", f"{base}/out", f"{base}/quarantine")
    got = {(r.entity_id, r.tag): r.m1 for r in out.collect()}
    assert got == {("abc1234567", "测X0000A"): 3, ("zz9999999", "山Q1W2E3"): 10}
    q = {(r.file_name, r.line_no): r.reason for r in spark.read.parquet(f"{base}/quarantine").collect()}
    assert q[("f1.csv", 3)] == "field_count" and q[("f2.csv", 3)] == "negative" and len(q) == 7


def test_read_lines_numbers_lines_across_blocks(spark):
    folder = tempfile.mkdtemp(prefix="csvl-")
    with open(os.path.join(folder, "big.txt"), "w") as f:
        f.write("\n".join(f"line-{i:06d}" for i in range(20000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        rows = csv_parts.read_lines(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r.line == f"line-{r.line_no:06d}" for r in rows)


def test_measure_ranks_share_ties(spark):
    df = spark.createDataFrame(
        [(f"e{i}", "t", *([v] + [0] * 8)) for i, v in enumerate([5, 9, 5, 1])], ops.SUMMARY_SCHEMA
    )
    got = {r.entity_id: (r["rank"], r.percent_rank) for r in ops.measure_ranks(df).collect()}
    assert got == {"e1": (1, 0.0), "e0": (2, 1 / 3), "e2": (2, 1 / 3), "e3": (4, 1.0)}
    assert ops.top_entities(df, "m1", 2).select("entity_id").collect() == [("e1",), ("e0",)]


def test_rollup_and_tag_changes(spark, lines):
    parsed = ops.csv_parse(lines)
    roll = {r.tag_char: r for r in ops.rollup_by_tag_char(ops.keyed_summary(parsed)).collect()}
    assert roll[None].n_keys == 2 and roll["测"].n_entities == 1
    assert ops.tag_changes(parsed).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_plain_reading_of_the_tables(spark, data_root, scale):
    import collections

    from digitspark.plans import summaries as jobs

    tables = os.path.join(data_root, scale)
    raw = spark.read.parquet(f"{tables}/summary_lines.parquet").collect()
    lines = {r.line_id: r for r in raw}
    parsed = {}
    for lid, r in lines.items():
        reason, fields = python_parse(r.line)
        parsed[lid] = (r.file_name, r.line_no, reason, fields)
    got = {r.line_id: r for r in jobs.csv_parse(spark, tables).collect()}
    assert set(got) == set(parsed)
    for lid, (_, _, reason, fields) in parsed.items():
        assert got[lid].reason == reason, lines[lid].line
        if fields:
            assert (got[lid].entity_id, got[lid].tag, *[got[lid][m] for m in ops.MEASURES]) == fields

    totals = collections.defaultdict(lambda: [0] * 9)
    for _, _, reason, fields in parsed.values():
        if reason is None:
            t = totals[fields[:2]]
            for i in range(9):
                t[i] += fields[2 + i]
    keyed = {(r.entity_id, r.tag): [r[m] for m in ops.MEASURES] for r in jobs.keyed_summary(spark, tables).collect()}
    assert keyed == dict(totals)

    best = sorted(totals.items(), key=lambda kv: (-kv[1][5], kv[0][0], kv[0][1]))[:10]
    top = jobs.summary_top_entities(spark, tables).orderBy("rank").collect()
    assert [(r.entity_id, r.tag, r.value) for r in top] == [(k[0], k[1], v[5]) for k, v in best]

    sums = {k: sum(v) for k, v in totals.items()}
    ranks = {(r.entity_id, r.tag): r["rank"] for r in jobs.summary_measure_ranks(spark, tables).collect()}
    for k, s in sums.items():
        assert ranks[k] == 1 + sum(1 for x in sums.values() if x > s)

    by_entity = collections.defaultdict(set)
    last = {}
    for file_name, line_no, reason, fields in parsed.values():
        if reason is None:
            by_entity[fields[0]].add(fields[1])
            if fields[0] not in last or (file_name, line_no) > last[fields[0]][0]:
                last[fields[0]] = ((file_name, line_no), fields[1])
    changes = {r.entity_id: (r.n_tags, r.tags, r.latest_tag) for r in jobs.tag_changes(spark, tables).collect()}
    assert changes == {e: (len(t), sorted(t), last[e][1]) for e, t in by_entity.items() if len(t) > 1}

    report = {r.file_name: r for r in jobs.summary_file_report(spark, tables).collect()}
    for f in {r.file_name for r in raw}:
        ids = [r.line_id for r in raw if r.file_name == f]
        mine = {lid: v for lid, v in parsed.items() if v[0] == f}
        assert report[f].rows == len(ids) and report[f].lines == len(set(ids))
        assert report[f].deliveries == max(collections.Counter(ids).values())
        assert report[f].valid == sum(1 for v in mine.values() if v[2] is None)
        assert report[f].cr_lines == sum(1 for lid in mine if lines[lid].line.endswith("\r"))
        assert report[f].bom == any(lines[lid].line.startswith("\ufeff") for lid in mine if lines[lid].line_no == 0)


def test_normalisation_of_whole_columns():
    # Deliberately odd strings: nulls, separate accents after a border, and the separator itself.
    import unicodedata

    import pyarrow as pa

    from digitspark.functions.text import nfkc

    for strings in ([], [None], ["e", "\u0301x", "ﬁ", None, "", "ＡＢ　１", "Å"], ["a\0é", "e\u0301"]):
        assert nfkc(pa.array(strings, pa.string())).to_pylist() == [s and unicodedata.normalize("NFKC", s) for s in strings]


def test_lines_are_normalised_once_when_only_valid_ones_are_kept(spark, capsys):
    lines = spark.createDataFrame(LINES, "line_id long, file_name string, line_no int, line string")
    valid = ops.csv_parse(lines).where("valid")
    valid.explain("simple")
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert {r["line_id"] for r in valid.collect()} == {i for i, reason in EXPECTED_REASON.items() if reason is None}
