"""WARC archives of web pages, and an audit that finds where two replicas of them differ.

Every record has a digest, and ordered offset ranges of an archive form a Merkle tree
over them. Replicas with equal roots are equal. Where roots differ, only the branches
that differ are followed down to the records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantwatch.plans.workspace import materialize

#: Pages whose ids lie in one range of this size share an archive.
ARCHIVE_PAGES = 1000
#: Bytes of the lowest ranges, how many ranges form one of the next level, and levels up to the root.
RANGE_BYTES, FAN_OUT, LEVELS = 1 << 16, 16, 4


def warc_records(pages: DataFrame, written_at: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Pages as WARC resource records: ``archive``, ``offset``, ``length`` and ``record`` bytes.

    ``pages`` needs ``page_id``, ``url`` and ``html``; a null url or html counts as empty.
    Records lie in the order of their ids, repeated rows one after another. Pages without
    an id aren't archived. Archives may be cut by id because ids are unique but for
    repeated rows.
    """
    url, html = F.coalesce("url", F.lit("")), F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    digest = F.sha1(F.concat(F.encode(url, "UTF-8"), html))
    uuid = F.regexp_replace(F.substring(digest, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "),
        F.regexp_replace(url, r"[\r\n]", ""),
        F.lit(f"\r\nWARC-Date: {written_at}\r\nWARC-Record-ID: <urn:uuid:"),
        uuid,
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "),
        F.length(html).cast("string"),
        F.lit("\r\n\r\n"),
    )
    record = F.concat(F.encode(head, "UTF-8"), html, F.encode(F.lit("\r\n\r\n"), "UTF-8"))
    rows = pages.where("page_id is not null").select(F.floor(F.col("page_id") / ARCHIVE_PAGES).alias("archive"), "page_id", record.alias("record"))
    sizes = rows.withColumn("length", F.length("record").cast("long"))
    before = Window.partitionBy("archive").orderBy("page_id", "record").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("archive", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "record")


def _joined_digest(order: str) -> Column:
    """One digest over the group's digests in order of a column."""
    parts = F.array_sort(F.collect_list(F.struct(order, "digest")))
    return F.sha2(F.array_join(F.transform(parts, lambda p: F.concat_ws(":", p[order].cast("string"), p["digest"])), ","), 256)


def merkle_levels(records: DataFrame) -> list[DataFrame]:
    """The trees of all archives from records to roots, each level with ``archive``, ``node`` and ``digest``.

    A record's node is its offset, and that of any range its start divided by its size.
    The last level has one node per RANGE_BYTES * FAN_OUT**(LEVELS - 1) bytes (256 MB).
    """
    digest = F.sha2(F.concat_ws(":", F.col("length").cast("string"), F.sha2("record", 256)), 256)
    levels = [materialize(records.select("archive", F.col("offset").alias("node"), digest.alias("digest")), "record_digests")]
    for size in [RANGE_BYTES] + [FAN_OUT] * (LEVELS - 1):
        parent = F.floor(F.col("node") / size)
        grouped = levels[-1].groupBy("archive", parent.alias("parent")).agg(_joined_digest("node").alias("digest"))
        levels.append(materialize(grouped.withColumnRenamed("parent", "node"), "range_digests"))
    return levels


def differing_records(first: DataFrame, second: DataFrame) -> DataFrame:
    """Records in which two replicas differ: ``archive``, ``offset`` and ``difference``.

    Both have the columns of ``warc_records``. The difference is ``changed``, or ``missing``
    or ``added`` for an offset at which only the first or only the second replica has a
    record. Equal replicas give an empty result, also if both are empty. If records
    repeat an offset within a replica, each of them is compared with each of the other's.
    """
    suspects = None
    trees = [merkle_levels(first), merkle_levels(second)]
    for level in range(LEVELS, -1, -1):
        left, right = (tree[level] for tree in trees)
        if suspects is not None:
            parent = F.floor(F.col("node") / (FAN_OUT if level else RANGE_BYTES)).alias("parent")
            left, right = (
                x.select("*", parent).join(suspects, ["archive", "parent"], "left_semi").select("archive", "node", "digest") for x in (left, right)
            )
        right = right.withColumnRenamed("digest", "other")
        differing = left.join(right, ["archive", "node"], "full").where(~F.col("digest").eqNullSafe(F.col("other")))
        if level:
            suspects = materialize(differing.select("archive", F.col("node").alias("parent")).distinct(), "differing_ranges")
    difference = F.when(F.col("other").isNull(), "missing").when(F.col("digest").isNull(), "added").otherwise("changed")
    return differing.select("archive", F.col("node").alias("offset"), difference.alias("difference"))
