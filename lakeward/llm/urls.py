"""Allowing and blocking pages by rules on their addresses, aliases included.

Rules decide first. A page that no rule fits takes the decision of its aliases:
the pages that redirects, canonical links, or spellings of one address connect
with it. A component with a blocked page is blocked, unless one of its pages is
explicitly allowed. DataFrame operations do all of the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.graph import components
from lakeward.llm.storage import read, saved

# (verdict, host, start of path)
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))
A_TO_Z = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty without one."""
    at = F.locate("://", url)
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def host_of(url: Column) -> Column:
    """The host, with A-Z in lower case."""
    return F.coalesce(F.translate(F.regexp_extract(after_scheme(url), r"\A[^/?#]*", 0), *A_TO_Z), F.lit(""))


def path_of(url: Column) -> Column:
    """The path up to a query or fragment."""
    return F.coalesce(F.regexp_extract(after_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def address(url: Column) -> Column:
    """One spelling for addresses that name the same page.

    The scheme, a fragment, and query parameters that only track visits make no
    difference, nor does a slash at the end.
    """
    query = F.regexp_extract(url, r"\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"\A(?:utm_\w*|ref|fbclid|gclid)(?:=|\z)")), "&")
    return F.when(host_of(url) != "", F.concat(host_of(url), F.regexp_replace(path_of(url), r"/+\z", ""),
                                               F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")))


def decoded(text: Column) -> Column:
    """Text of an attribute, with the character references that addresses have."""
    for sign, names in ((":", "colon|#0*58|#x0*3a"), ("/", "sol|#0*47|#x0*2f"), ("=", "equals|#0*61|#x0*3d"), ("&", "amp|#0*38|#x0*26")):
        text = F.regexp_replace(text, f"(?i)&(?:{names});", sign)
    return text


def attribute(html: Column, tag: str, value: str) -> Column:
    """An address in the first tag that fits; null without one."""
    return F.nullif(decoded(F.regexp_extract(html, rf"(?is)<{tag}[^>]*?{value}\s*=\s*[\"']?([^\"'\s>]+)", 1)), F.lit(""))


def canonical_target(html: Column) -> Column:
    """The address that a page gives as its canonical one."""
    return attribute(html, r"link\b(?=[^>]*\brel\s*=\s*[\"']?canonical\b)", r"\bhref")


def redirect_target(html: Column) -> Column:
    """The address that a page redirects to."""
    return attribute(html, r"meta\b(?=[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b)", r"\bcontent\s*=\s*[\"']?[^>]*?\burl")


def without_dots(path: Column) -> Column:
    """A path from the root, with ``.`` and ``..`` followed."""
    return F.array_join(F.aggregate(
        F.split(path, "/"), F.array().cast("array<string>"),
        lambda done, part: F.when(part == ".", done).when(part == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .otherwise(F.concat(done, F.array(part)))), "/")


def resolved(target: Column, base: Column) -> Column:
    """The whole address of a link's target on a page with the address ``base``."""
    origin, own = F.regexp_extract(base, r"\A[^:/?#]+://[^/?#]*", 0), path_of(base)
    path, rest = F.regexp_extract(target, r"\A[^?#]*", 0), F.regexp_extract(target, r"(?s)[?#].*", 0)
    folder = F.when(own == "", "/").otherwise(F.regexp_extract(own, r"(?s)\A.*/", 0))
    return (F.when(target.rlike(r"(?i)\A[a-z][a-z0-9+.\-]*:"), target)
            .when(target.startswith("//"), F.concat(F.regexp_extract(base, r"\A[^:/?#]+:", 0), target))
            .when(target.startswith("#"), base)
            .when(target.startswith("?"), F.concat(origin, own, target))
            .otherwise(F.concat(origin, without_dots(F.when(path.startswith("/"), path).otherwise(F.concat(folder, path))), rest)))


def rule_for(host: Column, path: Column, rules: tuple[tuple[str, str, str], ...]) -> Column:
    """(verdict, rule) of the longest rule that fits, or null; ``allow`` wins between rules of one length."""
    chosen = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, name, start in sorted(rules, key=lambda r: (len(r[1] + r[2]), r[0] == "allow")):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(name + start).alias("rule"))).otherwise(chosen)
    return chosen


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...], redirects: DataFrame | None = None) -> DataFrame:
    """A verdict for each page: page_id, host, path, rule, verdict and by_alias.

    ``pages`` has page_id, url and html; ``redirects``, if given, has the
    columns source and target with urls. ``rule`` is the longest rule that fits
    the url, null if none does; ``by_alias`` says that aliases decided. Pages
    that neither a rule nor an alias decides are allowed, as are null urls.
    """
    # A page may name another address than its own from which its links start.
    named = pages.select("page_id", "url", canonical_target(F.col("html")).alias("canonical"), redirect_target(F.col("html")).alias("redirect"),
                         attribute(F.col("html"), r"base\b", r"\bhref").alias("base"))
    named = named.withColumn("base", F.coalesce(resolved(F.col("base"), F.col("url")), "url"))

    def node(url: Column) -> Column:
        return F.when(address(url).isNotNull(), F.xxhash64(address(url)))
    judged = saved(named.select(
        "page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
        F.xxhash64(address(F.col("url"))).alias("node"), address(F.col("url")).isNotNull().alias("named"),
        *(resolved(F.col(c), F.col("base")).alias(c) for c in ("canonical", "redirect")))
        .withColumn("chosen", rule_for(F.col("host"), F.col("path"), rules))
        .select("page_id", "host", "path", "node", "named", F.array(node(F.col("canonical")), node(F.col("redirect"))).alias("targets"), "chosen.*"),
        "judged")
    edges = (judged.where("named").select(F.col("node").alias("a"), F.explode("targets").alias("b")).where(F.col("b").isNotNull()))
    if redirects is not None:
        edges = edges.unionByName(redirects.select(address(F.col("source")).alias("s"), address(F.col("target")).alias("t"))
                                  .dropna().select(F.xxhash64("s").alias("a"), F.xxhash64("t").alias("b")))
    # An address without links to others is a component of its own.
    reach = components(edges)
    decided = (judged.where(F.col("named") & F.col("verdict").isNotNull()).groupBy("node").agg(
        F.bool_or(F.col("verdict") == "allow").alias("allowed"))
        .join(reach, "node", "left").groupBy(F.coalesce("root", "node").alias("root")).agg(F.bool_or("allowed").alias("allowed")))
    by_node = (decided.join(reach, "root").select("node", "allowed")
               .unionByName(decided.join(reach, "root", "left_anti").select(F.col("root").alias("node"), "allowed")))
    alias = F.when(F.col("allowed"), "allow").when(~F.col("allowed"), "block")
    return (judged.join(by_node, "node", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.when(F.col("named"), alias), F.lit("allow")).alias("verdict"),
        (F.col("verdict").isNull() & F.col("named") & F.col("allowed").isNotNull()).alias("by_alias")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page allowed or blocked by address."""
    return judge_urls(read(spark, folder, "pages"), RULES)
