"""Judge web addresses by host and path rules in one sorted sweep, with DataFrame functions only.

A host is written backwards by label (``www.example.org`` as ``org.example.www.``), so
that a domain and all its subdomains form one interval of the sort order. Rules and
addresses are sorted together. Every interval border carries the stack of rules whose
intervals are open behind it, and an address takes the stack of the last border before
it. Of these nested rules, the longest whose path begins the address's path wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Addresses that are sorted together in one task.
SWEEP_ROWS = 1_000_000


def _backwards(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """page_id, host and path of every page's url; both are empty without a url or a ``://`` in it."""
    rest = F.when(F.instr("url", "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    return (pages.select("page_id", F.coalesce(rest, F.lit("")).alias("rest"))
            .withColumn("host", F.regexp_extract("rest", "^[^/?#]*", 0))
            .select("page_id", F.translate("host", UPPER, LOWER).alias("host"),
                    F.regexp_extract(F.expr("substring(rest, length(host) + 1)"), "^[^?#]*", 0).alias("path")))


def _borders(rules: DataFrame) -> DataFrame:
    """(key, stack): where the interval of a rule's host begins or ends, and the rules that are open from there on."""
    rule = F.struct(F.length(F.concat("host", "path")).alias("size"), F.concat("host", "path").alias("rule"), "verdict", "path", "host")
    by_host = rules.groupBy("host").agg(F.collect_set(rule).alias("rules"))
    parents = by_host.select("host", F.explode(F.expr(
        "transform(sequence(1, size(split(host, '[.]'))), i -> array_join(slice(split(host, '[.]'), i, 128), '.'))")).alias("parent"))
    stacks = (parents.join(by_host.withColumnRenamed("host", "parent"), "parent").groupBy("host")
              .agg(F.flatten(F.collect_list("rules")).alias("stack")))
    key = _backwards(F.col("host"))
    # "/" follows "." in the sort order, so it ends the interval of all keys that begin with the host.
    end = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("/"))
    stacks = stacks.select("host", "stack", key.alias("key"))
    return (stacks.select("key", "stack")
            .union(stacks.select(end, F.filter("stack", lambda one: one["host"] != F.col("host")))))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Per page: page_id, host, path, rule (null where none fits) and verdict.

    ``rules`` has host, path and verdict. A rule fits its host and all subdomains if
    the path begins with the rule's. The longest rule wins; of equal ones with
    different verdicts, the later in the alphabet ("block"). ``otherwise`` is the
    verdict where no rule fits.
    """
    sweeps = max(1, -(-pages.count() // SWEEP_ROWS), int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    rules = rules.where("host is not null and path is not null and verdict is not null")
    borders = _borders(rules).withColumn("sweep", F.explode(F.sequence(F.lit(0), F.lit(sweeps - 1))))
    urls = with_host_and_path(pages)
    events = urls.select(
        F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(sweeps)).cast("int").alias("sweep"), _backwards(F.col("host")).alias("key"),
        F.lit(1).alias("turn"), "page_id", "host", "path").unionByName(
            borders.withColumn("turn", F.lit(0)), allowMissingColumns=True)
    swept = events.withColumn("open", F.last("stack", ignorenulls=True).over(
        Window.partitionBy("sweep").orderBy("key", "turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    best = F.array_max(F.filter("open", lambda one: F.startswith(F.col("path"), one["path"])))
    return (swept.where("turn = 1").withColumn("best", best)
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict")))
