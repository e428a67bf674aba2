"""Checking replicas of web archives with hash trees over offset ranges.

Records are laid out as in a WARC file. Their digests are hashed together by
range of offsets, range by range up to one root a file. Two replicas are
compared from the roots down, and only below nodes that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ladderlake.llm.saved import saved

RANGE_BYTES = 1 << 18
FANOUT = 16
DATE = "1970-01-01T00:00:00Z"


def warc_record(record_id: Column, url: Column, body: Column, date: str = DATE) -> Column:
    """One WARC resource record as text; nulls are written as empty values."""
    body = F.coalesce(body, F.lit(""))
    fields = [("WARC-Type", F.lit("resource")), ("WARC-Record-ID", F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">")))]
    fields += [("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.coalesce(url, F.lit(""))), ("Content-Length", F.octet_length(body).cast("string"))]
    lines = [F.lit("WARC/1.1\r\n"), *(part for name, value in fields for part in (F.lit(f"{name}: "), value, F.lit("\r\n")))]
    return F.concat(*lines, F.lit("\r\n"), body, F.lit("\r\n\r\n"))


def archive_layout(pages: DataFrame, files: int) -> DataFrame:
    """Where each page's record lies in ``files`` archive files, with its digest.

    ``pages`` needs ``page_id``, ``url`` and ``html``. Returns ``file``,
    ``offset``, ``length``, ``record_id`` and ``digest``; only these narrow rows
    are shuffled. Pages with one id are ordered by digest.
    """
    record = warc_record(F.col("page_id"), F.col("url"), F.col("html"))
    rows = pages.select(F.pmod(F.xxhash64("page_id"), F.lit(files)).alias("file"), F.col("page_id").alias("record_id"), record.alias("record"))
    rows = rows.select("file", "record_id", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"))
    before = Window.partitionBy("file").orderBy("record_id", "digest").rowsBetween(Window.unboundedPreceding, -1)
    return rows.select("file", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), "length", "record_id", "digest")


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of ``(file, node, digest)`` over ``records``, from ranges of offsets to one root a file."""
    end = records.agg(F.max("offset")).first()[0] or 0
    node = F.floor(F.col("offset") / RANGE_BYTES)
    inner = records.select("file", node.alias("node"), F.col("offset").alias("place"), F.concat_ws(":", "offset", "length", "digest").alias("digest"))
    levels, width = [], RANGE_BYTES
    while True:
        ordered = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda x: x["digest"])
        levels.append(saved(inner.groupBy("file", "node").agg(F.sha2(F.array_join(ordered, "\n"), 256).alias("digest")), "hash-tree"))
        if width > end:
            return levels
        inner = levels[-1].select("file", F.floor(F.col("node") / FANOUT).alias("node"), F.col("node").alias("place"), "digest")
        width *= FANOUT


def _met(*keys: str) -> Column:
    """Whether a row has a counterpart of the same ``keys`` on the other side; each row is one row's counterpart."""
    group = Window.partitionBy(*keys)
    so_far = group.orderBy("offset").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ours, theirs = ~F.col("in_replica"), F.col("in_replica")
    nth = F.when(theirs, F.count_if(theirs).over(so_far)).otherwise(F.count_if(ours).over(so_far))
    return nth <= F.least(F.count_if(ours).over(group), F.count_if(theirs).over(group))


def damaged_records(records: DataFrame, replica: DataFrame) -> DataFrame:
    """The records of ``records`` and ``replica`` that are not the same in both, by file.

    Both are tables as ``archive_layout`` returns them. One row per record:
    ``file``, ``offset``, ``record_id`` and ``state``: changed, missing (from the
    replica) or extra. Offsets are those in ``records``, of extra ones those in
    the replica. Records that only moved, behind one of another length or a
    missing one, are not damaged and not reported. Equal or empty replicas give no row.
    """
    records, replica = saved(records, "layout"), saved(replica, "layout")  # narrow rows; each step would else hash all records again
    ours, theirs = hash_tree(records), hash_tree(replica)
    wrong = None
    for sides in reversed(list(zip(ours, theirs))):  # from the highest level that both have
        if wrong is not None:
            sides = [s.withColumn("above", F.floor(F.col("node") / FANOUT)).join(wrong, ["file", "above"], "left_semi").drop("above") for s in sides]
        a, b = sides[0], sides[1].withColumnRenamed("digest", "other")
        wrong = a.join(b, ["file", "node"], "full").where(~F.col("digest").eqNullSafe(F.col("other"))).select("file", F.col("node").alias("above"))
        wrong = saved(wrong, "differing")
    inside = [r.withColumn("above", F.floor(F.col("offset") / RANGE_BYTES)).join(wrong, ["file", "above"], "left_semi") for r in (records, replica)]
    inside = [r.select("file", "offset", "record_id", "digest", F.lit(side).alias("in_replica")) for r, side in zip(inside, (False, True))]
    rest = inside[0].unionByName(inside[1])
    for same in (["file", "offset", "digest"], ["file", "record_id", "digest"]):  # in place, then moved
        rest = rest.withColumn("met", _met(*same)).where("not met").drop("met")
    rest = rest.withColumn("same_id", _met("file", "record_id"))
    rest = rest.withColumn("changed", F.col("same_id") | _met("file", "offset", "same_id")).where("not (changed and in_replica)")
    state = F.when(F.col("changed"), "changed").when(F.col("in_replica"), "extra").otherwise("missing")
    return rest.select("file", "offset", "record_id", state.alias("state"))
