"""Allow and block rules for URLs, by host and path prefix.

A rule covers its host and all subdomains, for paths that start with its path;
the longest rule that covers a URL decides. With host names reversed label by
label, everything a rule covers for one host is an interval of sorted keys. A
URL is listed under its host and each parent domain, which are a handful, and
all keys and rules are sorted together. Sweeping through them, the rules whose
interval is open form a stack: those nested around the last rule passed. The
top of the stack that still covers a key is its longest rule.

Spark sorts by ranges, so the sweep runs in every partition at once; each takes
over the last rule of the partitions before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratecraft.llm.storage import saved

RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_host(url: Column) -> Column:
    """The host after the first ``://``, A-Z lower-cased; empty for null or without ``://``."""
    host = F.regexp_extract(_after_scheme(url), r"(?s)^([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.regexp_extract(_after_scheme(url), r"(?s)^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def _key(labels: Column, path: Column) -> Column:
    """Reversed host labels and the path. A byte below all others ends the host."""
    return F.concat(F.array_join(F.reverse(labels), "."), F.lit("\x00"), path)


def rule_table(spark: SparkSession, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """``host, path, verdict`` rows."""
    return spark.createDataFrame(rules, "host string, path string, verdict string")


def _with_stacks(rules: DataFrame) -> DataFrame:
    """``key, stack``: each rule's key and the rules nested around it, itself included."""
    keyed = rules.where("host is not null and path is not null").select(
        _key(F.split("host", r"\."), F.col("path")).alias("key"),
        F.struct(
            F.length(F.concat("host", "path")).alias("length"),
            F.concat("host", "path").alias("rule"),
            "verdict",
        ).alias("found"),
    )
    one_each = keyed.groupBy("key").agg(F.min("found").alias("found"))
    # Rules around a rule are prefixes of its key, so they are found by equality.
    prefixes = one_each.select(
        "key", F.explode(F.sequence(F.instr("key", "\x00"), F.length("key"))).alias("n")
    ).select(F.col("key").alias("inner"), F.substring("key", F.lit(1), F.col("n")).alias("key"))
    return (
        prefixes.join(one_each, "key")
        .groupBy(F.col("inner").alias("key"))
        .agg(F.collect_list(F.struct("key", "found")).alias("stack"))
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages``.

    ``rule`` is the longest fitting rule's host and path, null if none fits;
    then ``verdict`` is ``default``. Of rules with equal host and path the
    alphabetically first verdict holds (``allow``). A null URL, or one without
    ``://``, has an empty host and path, which no rule fits. Repeated rows are
    judged each; empty tables give an empty result or no rules.
    """
    urls = pages.select(
        F.col(id_col).alias("page_id"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path")
    )
    labels = F.split("host", r"\.")
    # The host and every parent domain; of them only those that some rule names.
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.slice(labels, i, F.size(labels)))
    named = rules.select(F.col("host").alias("domain")).where("domain is not null").distinct()
    targets = urls.select("host", "path").where("host <> ''").distinct()
    keys = (
        targets.select("host", "path", F.explode(parents).alias("labels"))
        .withColumn("domain", F.array_join("labels", "."))
        .join(named, "domain", "left_semi")
        .select("host", "path", _key(F.col("labels"), F.col("path")).alias("key"))
    )
    stacks = _with_stacks(rules)
    events = keys.withColumn("stack", F.lit(None).cast(stacks.schema["stack"].dataType)).unionByName(
        stacks, allowMissingColumns=True
    )
    # Rules come before URLs with the same key (nulls first).
    swept = saved(events.orderBy("key", F.col("host").asc_nulls_first()).withColumn("part", F.spark_partition_id()), "sweep")
    last_rule = F.max_by("stack", F.when(F.col("stack").isNotNull(), F.col("key")))
    # One row per partition of the sorted table.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        swept.groupBy("part")
        .agg(last_rule.alias("last"))
        .select("part", F.last("last", ignorenulls=True).over(earlier).alias("stack_before"))
    )
    so_far = Window.partitionBy("part").orderBy("key", F.col("host").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    opened = swept.withColumn("opened", F.last("stack", ignorenulls=True).over(so_far)).where("host is not null")
    active = F.filter(F.coalesce("opened", "stack_before"), lambda s: F.startswith(F.col("key"), s["key"]))
    fitting = (
        opened.join(before, "part", "left")
        .select("host", "path", F.array_max(F.transform(active, lambda s: s["found"])).alias("found"))
        .groupBy("host", "path")
        .agg(F.max("found").alias("found"))
    )
    return urls.join(fitting, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", F.lit(default)).alias("verdict"),
    )
