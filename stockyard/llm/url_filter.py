"""Allow or block URLs by a list of hosts and path prefixes.

A listed entry is a canonical URL without its scheme, such as ``example.com/en/``. It covers its
host with all subdomains, and every path that starts with its own. So a URL is covered by the
entries among its own host endings joined with its own path beginnings. These candidates first meet
a blocked Bloom filter: a hash picks one 64-bit block and a few bits in it, all of which are set if
the entry is listed. The few that pass are joined exactly with the list, which removes false hits.

Only DataFrame functions are used; the filter is a table of blocks, so nothing grows on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockyard.sources.files import load_table

#: Default list: one top-level host, one site section, its main host, and two path prefixes.
HOST_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
BROADCAST_ENTRIES = 1_000_000  # lists up to this length are sent to every executor
ENTRIES_PER_BLOCK = 4  # about 16 bits of filter an entry
BITS_PER_ENTRY = 4


def url_host(url: str | Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, in ASCII lower case."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def _bits(key: Column) -> Column:
    """The bits of one entry in its 64-bit block."""
    digest = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("bigint")
    for i in range(BITS_PER_ENTRY):
        place = F.shiftrightunsigned(digest, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return mask


def judge_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) per row of ``pages`` (page_id, url).

    ``rules`` has host, path and verdict (``allow`` or ``block``). The longest entry that covers a
    URL decides (of equally long ones, the one with the longer host); ``unlisted`` is the verdict
    where none does. A null url, or one without ``://``, has empty host and path and is unlisted. Entries with a null
    part are ignored; of entries that differ only in their verdict, ``block`` holds. Repeated rows
    are answered each, and an empty table gives no rows.
    """
    listed = (rules.where("host IS NOT NULL AND path IS NOT NULL AND verdict IS NOT NULL")
              .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
              .select("host", "path", "verdict", F.concat("host", "path").alias("entry")))
    sizes = listed.agg(F.count("*").alias("n"), F.collect_set(F.length("path")).alias("lengths")).first()
    blocks = sizes["n"] // ENTRIES_PER_BLOCK + 1
    small = F.broadcast if sizes["n"] <= BROADCAST_ENTRIES else (lambda frame: frame)

    judged = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    endings = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lengths = F.array(*map(F.lit, sorted(sizes["lengths"]))) if sizes["lengths"] else F.array().cast("array<int>")
    candidates = (
        judged.where("host <> ''").select("host", "path").distinct()
        .withColumn("ending", F.explode(endings))
        .withColumn("length", F.explode(F.filter(lengths, lambda n: n <= F.length("path"))))
        .withColumn("beginning", F.expr("substring(path, 1, length)"))
        .withColumn("key", F.concat("ending", "beginning")))
    bloom = listed.groupBy(_block(F.col("entry"), blocks).alias("block")).agg(F.bit_or(_bits(F.col("entry"))).alias("set"))
    possible = candidates.withColumn("block", _block(F.col("key"), blocks)).join(small(bloom), "block").where(
        F.col("set").bitwiseAND(_bits(F.col("key"))) == _bits(F.col("key")))
    exact = small(listed.select(F.col("host").alias("ending"), F.col("path").alias("beginning"), "entry", "verdict"))
    decided = possible.join(exact, ["ending", "beginning"]).groupBy("host", "path").agg(
        F.max(F.struct(F.length("entry"), F.length("ending"), "entry", "verdict")).alias("best"))
    return judged.join(decided, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("best.entry").alias("rule"),
        F.coalesce("best.verdict", F.lit(unlisted)).alias("verdict"))


def judge_urls_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the URL of every page by the default list."""
    rules = spark.createDataFrame(HOST_RULES, "host string, path string, verdict string")
    return judge_urls(load_table(spark, tables_dir, "pages"), rules)
