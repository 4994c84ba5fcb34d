"""Allow or block URLs by written rules and, where none fits, by what similar URLs got.

The paths of each host form a tree of templates: segments with digits, and
levels with many different segments, become wildcards. Rules decide whole
branches, so the other branches of a host have no examples of their own: they
take the smoothed share of blocked URLs of the same template on other hosts,
and are rejected when it is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sqlweave.llm.shared import shipped, stored

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_parts(url: str = "url") -> tuple[F.Column, F.Column]:
    """Host and path of a URL; both empty if it is null or has no ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)"))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, _UPPER, _LOWER), path


def matching_rule(rules: Sequence[tuple[str, str]]) -> F.Column:
    """The longest rule that fits columns host and path, as struct of rule and verdict, or null.

    A rule is (verdict, ``host/path``). It fits its host and every subdomain,
    if the path begins with the rule's. The rules are a short, written list;
    they become one expression.
    """
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule.partition("/")
        own = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        answer = F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fits.append(F.when(own & F.col("path").startswith(slash + path), answer))
    return F.coalesce(*fits) if fits else F.lit(None).cast("struct<rule:string,verdict:string>")


def path_templates(urls: DataFrame, depth: int = 4, max_branches: int = 50, decided: str | None = None) -> DataFrame:
    """Add column template to rows with host and path.

    Runs of digits become ``*``. Below, a level with more than ``max_branches``
    different segments under one parent becomes ``*`` too. Segments beyond
    ``depth`` are summed up as ``**``.

    ``decided`` names a boolean column that tells the examples. Segments found
    in examples of any host then keep their names, and only the others of a
    wide level are put together, as ``(other)``.
    """
    steps = F.split(F.regexp_replace("path", "[0-9]+", "*"), "/")
    rows = urls.withColumn("__steps", F.slice(steps, 2, 1 << 30)).withColumn("template", F.lit(""))
    for level in range(depth):
        step = F.get("__steps", F.lit(level))
        rows = rows.withColumn("__step", step)
        seen = rows.where("__step is not null")
        if decided:
            seen = stored(seen.groupBy("host", "template", "__step").agg(F.max(decided).alias("__known")), "url-segments")
            known = shipped(stored(seen.where("__known").select("template", "__step").distinct(), "known-segments"))
            unknown = seen.join(known, ["template", "__step"], "left_anti")
        else:
            unknown = seen.select("host", "template", "__step").distinct()
        wide = unknown.groupBy("host", "template").count().where(F.col("count") > max_branches)
        wide = shipped(stored(wide.select("host", "template", F.lit(True).alias("__wide")), "wide-branches"))
        rows = rows.join(wide, ["host", "template"], "left")
        name = F.when(F.col("__wide"), F.lit("*")).otherwise(F.col("__step"))
        if decided:
            kept = seen.join(wide, ["host", "template"], "left_semi").join(known, ["template", "__step"], "left_semi")
            kept = shipped(stored(kept.select("host", "template", "__step", F.lit(True).alias("__kept")), "kept-segments"))
            rows = rows.join(kept, ["host", "template", "__step"], "left")
            other = F.col("__wide") & F.col("__kept").isNull()
            name = F.when(other, F.lit("(other)")).otherwise(F.col("__step"))
        longer = F.concat("template", F.lit("/"), name)
        rows = rows.withColumn("template", F.when(F.col("__step").isNull(), F.col("template")).otherwise(longer))
        rows = rows.drop("__step", "__wide", "__kept")
    deeper = F.when(F.size("__steps") > depth, F.lit("/**")).otherwise(F.lit(""))
    return rows.withColumn("template", F.concat("template", deeper)).drop("__steps")


def rejected_templates(
    labelled: DataFrame, threshold: float = 0.9, prior_weight: float = 10.0, similar: float = 2.0
) -> DataFrame:
    """Templates to block: host and template.

    ``labelled`` has host, template and blocked (boolean). The share of blocked
    URLs is smoothed towards the overall one as if by ``prior_weight`` more
    URLs. Branches within ``similar`` standard errors of their host's share are
    pooled.
    """
    bad = F.col("blocked").cast("int")
    branches = stored(
        labelled.groupBy("host", "template").agg(F.count(F.lit(1)).alias("n"), F.sum(bad).alias("bad")), "url-branches"
    )
    overall = branches.agg((F.sum("bad") / F.sum("n")).alias("prior"))
    hosts = branches.groupBy("host").agg((F.sum("bad") / F.sum("n")).alias("host_share"))
    spread = F.sqrt(F.col("host_share") * (1 - F.col("host_share")) / F.col("n"))
    alike = F.abs(F.col("bad") / F.col("n") - F.col("host_share")) <= similar * spread
    group = F.when(alike, F.lit("(similar)")).otherwise(F.col("template"))
    grouped = branches.join(hosts, "host").withColumn("group", group)
    pooled = grouped.groupBy("host", "group").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    purity = (F.col("bad") + prior_weight * F.col("prior")) / (F.col("n") + prior_weight)
    rejected = pooled.join(F.broadcast(overall)).where(purity >= threshold).select("host", "group")
    return grouped.join(rejected, ["host", "group"], "left_semi").select("host", "template")


def rejected_by_likeness(
    urls: DataFrame, threshold: float = 0.9, prior_weight: float = 10.0, similar: float = 2.0
) -> DataFrame:
    """Templates to block where a host has no examples: one column, template.

    ``urls`` has host, template and blocked (boolean, null without a verdict).
    Every beginning of a template is a node. It learns from the hosts on which
    all its URLs have a verdict, each host's share counting alike, since one
    rule often covers a whole host. From the root down, a node within
    ``similar`` standard errors of the node above is judged like that one;
    another takes its own share, smoothed towards the one above as if by
    ``prior_weight`` more URLs. The root has the mean share of all hosts, which
    alone rejects nothing.
    """
    bad = F.sum(F.col("blocked").cast("int"))
    sums = urls.groupBy("host", "template").agg(F.count(F.lit(1)).alias("urls"), F.count("blocked").alias("n"), bad.alias("bad"))
    branches = stored(sums, "url-branches")
    hosts = branches.groupBy("host").agg((F.sum("bad") / F.sum("n")).alias("share"))
    overall = hosts.agg(F.avg("share").alias("prior"))
    steps = F.split("template", "/")
    nodes = F.transform(
        F.sequence(F.least(F.lit(2), F.size(steps)), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/")
    )
    by_host = branches.select("host", "urls", "n", "bad", F.explode(nodes).alias("node")).groupBy("host", "node")
    by_host = by_host.agg(F.sum("urls").alias("urls"), F.sum("n").alias("n"), F.sum("bad").alias("bad")).where("urls = n")
    learned = by_host.groupBy("node").agg(
        F.count(F.lit(1)).alias("hosts"), F.sum("n").alias("n"), F.avg(F.col("bad") / F.col("n")).alias("share")
    )
    learned = shipped(stored(learned, "url-nodes"))

    def purity(above: F.Column, node: F.Column) -> F.Column:
        apart = F.abs(node["share"] - above) > similar * F.sqrt(above * (1 - above) / node["hosts"])
        return F.when(apart, (node["n"] * node["share"] + prior_weight * above) / (node["n"] + prior_weight)).otherwise(above)

    open_templates = branches.where("n < urls").select("template").distinct()
    path = F.array_sort(F.collect_list(F.struct("level", "hosts", "n", "share")))
    paths = open_templates.select("template", F.posexplode(nodes).alias("level", "node")).join(learned, "node")
    judged = paths.groupBy("template").agg(path.alias("path")).join(F.broadcast(overall))
    judged = judged.withColumn("purity", F.aggregate("path", F.col("prior"), purity))
    return judged.where((F.col("purity") >= threshold) & (F.col("purity") > F.col("prior"))).select("template")


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Verdict on every URL: the id column, host, path, rule, verdict and template.

    URLs that a rule decides are the labelled examples for the rest. URLs
    without a fitting rule are blocked if their template is rejected for what
    it got on other hosts, and allowed otherwise, as are null and malformed
    ones.
    """
    host, path = url_parts(url_col)
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    urls = urls.withColumn("found", matching_rule(rules)).withColumn("decided", F.col("found").isNotNull())
    urls = stored(path_templates(urls, decided="decided"), "url-templates")
    examples = urls.where("host != ''").select("host", "template", (F.col("found.verdict") == "block").alias("blocked"))
    rejected = stored(rejected_by_likeness(examples).withColumn("rejected", F.lit(True)), "rejected-templates")
    verdict = F.coalesce("found.verdict", F.when(F.col("rejected") & (F.col("host") != ""), F.lit("block")), F.lit("allow"))
    return urls.join(shipped(rejected), "template", "left").select(
        id_col, "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"), "template"
    )
