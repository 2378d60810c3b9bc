"""Archives can be read back record by record, and the audit finds exactly the damaged records."""

from __future__ import annotations

from plantwatch.llm.warc_audit import differing_records, warc_records
from plantwatch.sources.tables import read_table

PAGES = "page_id long, url string, html string"


def pages(spark, n):
    rows = [(i * 7, f"https://site.invalid/{i}", f"<p>page {i} é</p>" * (i % 50)) for i in range(n)]
    return spark.createDataFrame([*rows, (3, None, None), (3, None, None), (None, "u", "h")], PAGES).selectExpr("*", "1 as archive", "2 as length")


def test_archives_read_back(spark):
    rows = warc_records(pages(spark, 400)).orderBy("archive", "offset").collect()
    assert len(rows) == 402
    files: dict[int, bytes] = {}
    for r in rows:
        file = files.get(r.archive, b"")
        assert r.offset == len(file) and r.length == len(r.record)
        files[r.archive] = file + r.record
    head, body = bytes(rows[-1].record).split(b"\r\n\r\n", 1)
    length = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
    assert body[length:] == b"\r\n\r\n" and body[:length].decode() == "<p>page 399 é</p>" * 49


def test_damage_is_located(spark):
    records = warc_records(pages(spark, 800)).cache()
    rows = records.collect()
    # Made-up damage: one record changed, one lost, one added.
    changed, lost = rows[17], rows[500]
    replica = [r for r in rows if r != lost]
    replica[17] = (changed.archive, changed.offset, changed.length, bytes(changed.record[:-1]) + b"#")
    replica.append((99, 5, 1, b"x"))
    found = differing_records(records, spark.createDataFrame(replica, records.schema)).collect()
    assert sorted(map(tuple, found)) == sorted(
        [(changed.archive, changed.offset, "changed"), (lost.archive, lost.offset, "missing"), (99, 5, "added")]
    )


def test_equal_and_empty_replicas(spark, small_dir):
    records = warc_records(read_table(spark, small_dir, "pages"))
    assert differing_records(records, records).isEmpty()
    none = warc_records(spark.createDataFrame([], PAGES))
    assert differing_records(none, none).isEmpty()
