"""WARC archives: writing records, and reading them back by verified record boundaries.

Archives are plain WARC/1.0 files that Spark splits among tasks. A task cannot tell
whether the magic line ``WARC/1.0`` in its part of a file begins a record or belongs
to a payload. So each magic line is only a candidate: its header says where the next
record would begin. From the start of the file, the chain of these successors is
followed by pointer jumping. Candidates off the chain are payload.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.llm.tables import keep, small_side

MAGIC = "WARC/1.0\r\n"
BLANK = "\r\n\r\n"
HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
#: The profile that marks a record as a repeat of an earlier payload.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """Upper-case base32 SHA-1, as in WARC digests."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", min_bytes: int = 0, date: dt.datetime | None = None) -> None:
    """Write one record per row to WARC files in the new folder ``path``.

    Among equal payloads of at least ``min_bytes`` bytes, the row with the smallest id
    is written as a response. The others are revisits that refer to it and carry no
    payload. A null payload is empty. A null url has no target line, and line breaks in
    a url become spaces. Ids name the records, so they should be unique.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).cast("string").alias("id"), F.col(id_col).alias("key"),
                        F.regexp_replace(url_col, r"[\r\n]+", " ").alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", sha1_base32(F.col("payload").cast("binary")))
    first = keep(rows.where(F.octet_length("payload") >= min_bytes).groupBy("digest")
                 .agg(F.min("key").cast("string").alias("first_id")), "first-payloads")
    rows = rows.join(small_side(first), "digest", "left")
    response = F.coalesce(F.col("first_id") == F.col("id"), F.lit(True))
    block = F.when(response, F.concat(F.lit(HTTP_HEAD), "payload")).otherwise("")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    when = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    head = F.concat_ws(
        "\r\n", F.lit(MAGIC.strip()), line("WARC-Type", F.when(response, "response").otherwise("revisit")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce("id", F.lit("")), F.lit(">"))),
        line("WARC-Date", F.lit(when)), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(~response, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "first_id", F.lit(">")))),
        F.when(~response, line("WARC-Profile", F.lit(SAME_PAYLOAD))),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", F.octet_length(block).cast("string")))
    rows.select(F.concat(head, F.lit(BLANK), block).alias("value")).write.option("lineSep", BLANK).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The text between magic lines: (file, block, seq, value) in file order."""
    return (spark.read.option("lineSep", MAGIC).text(path)
            .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("seq"), "value"))


def _with_starts(pieces: DataFrame) -> DataFrame:
    """Add ``start``, the offset of the magic line before each piece, from the pieces' ``length``.

    Every byte of a file is in one piece or magic line, so lengths add up to offsets:
    within a task's part of the file first, then over the parts before it.
    """
    step = F.col("length") + len(MAGIC)
    part = pieces.groupBy("file", "block").agg(F.sum(step).alias("bytes"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    part = part.select("file", "block", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("file", "block").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    return (pieces.withColumn("inside", F.coalesce(F.sum(step).over(inside), F.lit(0)))
            .join(part, ["file", "block"])
            .withColumn("start", F.col("offset") + F.col("inside") - len(MAGIC)).drop("inside", "offset", "seq", "block"))


def _field(name: str) -> Column:
    return F.nullif(F.regexp_extract("head", rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))


def _payload(value: Column) -> Column:
    """The bytes after the record's header and the HTTP header, up to the block's end."""
    head = F.octet_length(F.substring_index(value, BLANK, 1)) + len(BLANK)
    block = F.substring(value.cast("binary"), head + 1, F.col("content_length").cast("int"))
    http = F.octet_length(F.substring_index(block.cast("string"), BLANK, 1)) + len(BLANK)
    return F.substring(block, http + 1, F.octet_length(block))


def _on_chain(candidates: DataFrame) -> DataFrame:
    """Add ``record``: the start of the last record on the file's chain at or before each candidate.

    Candidates that follow each other without a gap form a run. Only the places where
    a chain enters a run take part in pointer jumping: each round doubles the length of
    the jumps, so the number of rounds grows with the logarithm of the number of breaks.
    """
    order = Window.partitionBy("file").orderBy("start")
    runs = keep(candidates.withColumn(
        "run", F.sum(F.when(F.lag("next").over(order) == F.col("start"), 0).otherwise(1)).over(order)), "runs")
    exits = runs.groupBy("file", "run").agg(F.max_by("next", "start").alias("jump"))
    landing = exits.select("file", F.col("jump").alias("start"))
    landing = landing.union(runs.where("start = 0").select("file", "start")).distinct()
    entries = keep(runs.select("file", "run", "start").join(landing, ["file", "start"]).join(exits, ["file", "run"]),
                   "chain-entries")
    reached = entries.where("start = 0").select("file", "start")
    while True:
        ahead = entries.select("file", F.col("start").alias("jump"), F.col("jump").alias("farther"))
        found = keep(reached.union(entries.join(reached, ["file", "start"]).join(ahead, ["file", "jump"])
                                   .select("file", F.col("jump").alias("start"))).distinct(), "chain-reached")
        if found.count() == reached.count():
            break
        reached = found
        entries = keep(entries.join(ahead, ["file", "jump"], "left")
                       .select("file", "run", "start", F.col("farther").alias("jump")), "chain-entries")
    first = (found.join(runs.select("file", "start", "run"), ["file", "start"])
             .groupBy("file", "run").agg(F.min("start").alias("entry")))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (runs.join(first, ["file", "run"], "left")
            .withColumn("record", F.last(F.when(F.col("start") >= F.col("entry"), F.col("start")), True).over(upto))
            .drop("run", "entry"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: record_id, record_type, refers_to, url, payload_bytes, payload_digest, stated_digest.

    Size and digest are those of the payload that was read. Revisits have none of
    their own: their size and digest come from the record they refer to.
    """
    value = F.col("value")
    slim = _pieces(spark, path).withColumns({
        "length": F.octet_length("value").cast("long"), "head": F.substring_index("value", BLANK, 1)})
    slim = slim.withColumn("content_length", _field("Content-Length").try_cast("long"))
    slim = slim.withColumn("size", F.octet_length("head") + 2 * len(BLANK) + F.col("content_length"))
    whole = F.col("length") == F.col("size")
    payload = F.when(whole, _payload(value))
    slim = slim.select("file", "block", "seq", "length", "head", "content_length", "size", whole.alias("whole"),
                       F.octet_length(payload).cast("long").alias("payload_bytes"), sha1_base32(payload).alias("payload_digest"))
    located = _with_starts(slim).where("start >= 0").withColumn("next", F.col("start") + len(MAGIC) + F.col("size"))
    located = keep(_on_chain(located), "records")
    records = located.where("record = start")

    # Records whose payload holds magic lines are put together from their pieces.
    torn = records.where("not coalesce(whole, false)").select("file", F.col("start").alias("record"), "content_length")
    if not torn.isEmpty():
        files = F.broadcast(torn.select("file").distinct())
        pieces = _pieces(spark, path).join(files, "file").withColumn("length", F.octet_length("value").cast("long"))
        joined = (_with_starts(pieces).join(located.select("file", "start", "record"), ["file", "start"])
                  .join(torn, ["file", "record"]).groupBy("file", "record", "content_length")
                  .agg(F.array_sort(F.collect_list(F.struct("start", "value"))).alias("pieces"))
                  .withColumn("value", F.array_join(F.transform("pieces", lambda p: p["value"]), MAGIC))
                  .select("file", F.col("record").alias("start"), _payload(value).alias("payload"))
                  .select("file", "start", F.octet_length("payload").cast("long").alias("all_bytes"),
                          sha1_base32(F.col("payload")).alias("all_digest")))
        records = (records.join(joined, ["file", "start"], "left")
                   .withColumns({"payload_bytes": F.coalesce("all_bytes", "payload_bytes"),
                                 "payload_digest": F.coalesce("all_digest", "payload_digest")}))
    name = lambda field: F.regexp_extract(_field(field), "^<urn:page:(.*)>$", 1)
    rows = records.select(
        name("WARC-Record-ID").alias("record_id"), _field("WARC-Type").alias("record_type"),
        name("WARC-Refers-To").alias("refers_to"), _field("WARC-Target-URI").alias("url"), "payload_bytes",
        "payload_digest", F.regexp_extract(_field("WARC-Payload-Digest"), "^sha1:(.*)$", 1).alias("stated_digest"))
    full = rows.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to")).agg(
        F.max("payload_bytes").alias("full_bytes"), F.max("payload_digest").alias("full_digest"))
    again = rows.where("record_type = 'revisit'").join(full, "refers_to", "left").select(
        "record_id", "record_type", "refers_to", "url", F.col("full_bytes").alias("payload_bytes"),
        F.col("full_digest").alias("payload_digest"), "stated_digest")
    return rows.where("record_type <> 'revisit'").withColumn("refers_to", F.lit(None).cast("string")).unionByName(again)
