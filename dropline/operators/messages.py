"""Messages: routing to topics, encoding, charsets and publishing to a sink.

Publishing keeps each file's lines in file order without any shuffle: the lines of a file
version are produced by the one task that holds its bytes, and ``sortWithinPartitions``
(topic, file_id, line_no) fixes the order inside that task before the sink writes.  A topic
broker then keeps per-key order because every message of a file carries the file name as
its key.  Different files proceed in parallel.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# windows-1252 bytes 0x80-0x9F that hold characters (the other five positions are unassigned),
# taken from the standard codec; every other byte value equals its Latin-1 code point.
CP1252_HIGH = {b: bytes([b]).decode("cp1252") for b in range(0x80, 0xA0)
               if b not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)}
_CP1252_SPECIALS = "".join(CP1252_HIGH.values())
_CP1252_AS_LATIN1 = "".join(chr(b) for b in CP1252_HIGH)
_NOT_CP1252 = "[^\\x00-\\x7F\\xA0-\\xFF" + _CP1252_SPECIALS + "]"

# Charsets Spark's encode() handles natively, by the names routes use.
NATIVE_CHARSETS = ["UTF-8", "US-ASCII", "ISO-8859-1", "UTF-16BE", "UTF-16LE", "UTF-16", "UTF-32"]


def encode_charset(text, charset) -> Column:
    """Bytes of ``text`` in a charset named by a column (UTF-8 and Spark's native charsets,
    plus windows-1252 with '?' substitution)."""
    t = F.col(text) if isinstance(text, str) else text
    cs = F.upper(F.col(charset) if isinstance(charset, str) else charset)
    expr = F.when(cs.isin("UTF-8", "UTF8"), t.cast("binary"))
    for name in NATIVE_CHARSETS[1:]:
        expr = expr.when(cs == name, F.encode(t, name))
    return expr.when(cs.isin("WINDOWS-1252", "CP1252"), encode_cp1252(t)).otherwise(_unknown(cs))


def _unknown(charset: Column) -> Column:
    """Stop the job and name a charset that cannot be encoded or decoded; a null charset gives null."""
    return F.when(charset.isNotNull(), F.raise_error(F.concat(F.lit("unknown charset: "), charset)).cast("binary"))


def _is_ascii(t: Column) -> Column:
    """True for pure ASCII text (one byte per character), the common case for flat files."""
    return F.octet_length(t) == F.char_length(t)


def encode_cp1252(text) -> Column:
    """windows-1252 bytes; each character it cannot represent becomes one '?' per code point.

    ASCII text is already windows-1252 and skips the substitution.
    """
    t = F.col(text) if isinstance(text, str) else text
    substituted = F.regexp_replace(t, _NOT_CP1252, "?")
    legacy = F.encode(F.translate(substituted, _CP1252_SPECIALS, _CP1252_AS_LATIN1), "ISO-8859-1")
    return F.when(_is_ascii(t), t.cast("binary")).otherwise(legacy)


def cp1252_replacements(text) -> Column:
    """Number of code points windows-1252 cannot represent."""
    t = F.col(text) if isinstance(text, str) else text
    slow = F.char_length(t) - F.char_length(F.regexp_replace(t, _NOT_CP1252, ""))
    return F.when(_is_ascii(t), F.lit(0)).otherwise(slow).cast("int")


def route_versions(files: DataFrame, routes: DataFrame) -> DataFrame:
    """Each file version joined to every route watching its zone (exact, case-sensitive zone)."""
    return files.join(routes, "zone")


def to_messages(lines: DataFrame, keyed: bool = True, charset: str = "UTF-8") -> DataFrame:
    """(topic, file_id, line_no, msg_key, msg_value): key is the file name, value the line.

    Both are encoded in ``charset`` (UTF-8 by default).  With ``keyed=False`` messages carry
    no key; a broker then spreads one file over partitions and per-file order is lost.
    """
    key = encode_charset(F.col("file_name"), F.lit(charset)) if keyed else F.lit(None).cast("binary")
    return lines.select("topic", "file_id", "line_no", key.alias("msg_key"),
                        encode_charset(F.col("value"), F.lit(charset)).alias("msg_value"))


def decode_charset(payload, charset) -> Column:
    """Text of message bytes in a charset named by a column.

    UTF-8 never fails: each maximal invalid sequence becomes U+FFFD.  Spark's native
    charsets decode directly; windows-1252 maps its 27 extra characters back from Latin-1.
    """
    b = F.col(payload) if isinstance(payload, str) else payload
    cs = F.upper(F.col(charset) if isinstance(charset, str) else charset)
    expr = F.when(cs.isin("UTF-8", "UTF8"), F.make_valid_utf8(b.cast("string")))
    for name in NATIVE_CHARSETS[1:]:
        expr = expr.when(cs == name, F.decode(b, name))
    latin = F.decode(b, "ISO-8859-1")
    return expr.when(cs.isin("WINDOWS-1252", "CP1252"), F.translate(latin, _CP1252_AS_LATIN1, _CP1252_SPECIALS)) \
        .otherwise(_unknown(cs).cast("string"))


def in_file_order(messages: DataFrame) -> DataFrame:
    """Fix delivery order: within each task, by topic, file and line.

    A file's lines are all in one task (the one that split its bytes), so each file is
    delivered whole and in order, without interleaving inside that task; files handled by
    different tasks may interleave on a topic, and consumers separate them by key.
    """
    return messages.sortWithinPartitions("topic", "file_id", "line_no")


def unbroken_files(messages: DataFrame, partitions: int) -> DataFrame:
    """Delivery order in which no file's messages are interleaved with another's.

    Each file goes to one of ``partitions`` partitions of its topic, chosen by its key (or its id, if it
    has none), and each partition is written by one task, file after file.  So a consumer of a partition
    can read a file's header and then count its messages, while partitions proceed in parallel.
    """
    place = F.pmod(F.xxhash64(F.coalesce("msg_key", F.col("file_id").cast("string").cast("binary"))), F.lit(partitions)).cast("int")
    return messages.withColumn("topic_partition", place).repartition("topic", "topic_partition") \
        .sortWithinPartitions("topic", "topic_partition", "file_id", "line_no")


class FolderSink:
    """Offline sink: Parquet under ``<root>/batch_id=<n>/topic=<topic>``, and a folder for each partition if messages name theirs.

    Writing a batch replaces that batch's folder as a whole, so a retried batch rewrites its own
    output instead of adding a second copy, whatever topics it reaches the second time.
    """

    def __init__(self, root: str):
        self.root = root

    def write(self, messages: DataFrame, batch_id: int = 0) -> None:
        places = [c for c in ("topic", "topic_partition") if c in messages.columns]
        messages.write.mode("overwrite").partitionBy(*places).parquet(os.path.join(self.root, f"batch_id={int(batch_id)}"))

    def read(self, spark) -> DataFrame:
        return spark.read.parquet(self.root)

    def read_with_position(self, spark) -> DataFrame:
        """Rows as stored, with the stored file and row position (the order the sink received)."""
        return spark.read.parquet(self.root).select(
            "*", F.col("_metadata.file_path").alias("_sink_file"), F.col("_metadata.row_index").alias("_sink_row"))


class KafkaSink:
    """Broker sink: one message per row to the row's topic, keyed by file name.

    Needs Spark's Kafka connector on the classpath.  Kafka writes are at-least-once; a
    retried batch may resend, and consumers dedupe on (topic, partition, offset) or on
    (key, line position).
    """

    def __init__(self, bootstrap_servers: str, options: dict | None = None):
        self.bootstrap_servers = bootstrap_servers
        self.options = options or {}

    def write(self, messages: DataFrame, batch_id: int = 0) -> None:
        place = [F.col("topic_partition").alias("partition")] if "topic_partition" in messages.columns else []
        (messages.select("topic", F.col("msg_key").alias("key"), F.col("msg_value").alias("value"), *place)
         .write.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
         .options(**self.options).save())


def sink_for(path_or_servers: str):
    """A folder sink for a path, a broker sink for 'kafka://host:port,...'."""
    if path_or_servers.startswith("kafka://"):
        return KafkaSink(path_or_servers[len("kafka://"):])
    return FolderSink(os.path.abspath(path_or_servers) if "://" not in path_or_servers else path_or_servers)
