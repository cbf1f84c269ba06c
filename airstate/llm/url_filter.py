"""Verdicts on URLs by rules, and by character models where no rule fits.

Two smoothed variable-order Markov models of characters are trained on the
URLs that rules allow and block.  The difference of their log-likelihoods per
character decides the rest, against a threshold calibrated on URLs kept out
of the training.  Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airstate.sources.workspace import new_work_dir

#: Host and beginning of the path, and the verdict.  The longest rule that fits wins.
RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
#: Characters of context at most.
ORDER = 3
#: A longer context outweighs the next shorter one from this many observations on.
PRIOR = 4.0
_START, _END = "\u0002", "\u0003"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty if the URL is null or holds no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.expr("substring(_url, instr(_url, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), _UPPER, _LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule for the host or a domain above it whose path begins the URL's."""
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, begin = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith("." + domain)) & path.startswith(slash + begin), rule))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _windows(texts: DataFrame) -> DataFrame:
    """Every character of each ``name`` behind its context, and an end."""
    signs = F.split(F.concat(F.lit(_START * ORDER), "name", F.lit(_END)), "")
    places = F.sequence(F.lit(0), F.size("signs") - ORDER - 1)
    window = lambda i: F.concat(*[F.get("signs", i + k) for k in range(ORDER + 1)])
    return texts.withColumn("signs", signs).select("name", *[c for c in texts.columns if c != "name"], F.explode(F.transform(places, window)).alias("window"))


def _ratios(windows: DataFrame) -> DataFrame:
    """Per distinct window, the log-likelihood ratio of its last character in the two models."""
    seen = windows.groupBy("window").agg(F.count_if(F.col("label") == "allow").alias("allow"), F.count_if(F.col("label") == "block").alias("block")).checkpoint()
    signs = seen.select(F.substring("window", -1, 1).alias("sign"), "allow", "block").groupBy("sign").agg(F.sum("allow").alias("allow"), F.sum("block").alias("block"))
    n_signs, *totals = signs.agg(F.count("sign"), F.sum("allow"), F.sum("block")).first()
    for label, total in zip(("allow", "block"), totals):
        last = Window.partitionBy(F.substring("window", -1, 1))
        chance = (F.sum(label).over(last) + PRIOR / max(1, n_signs)) / ((total or 0) + PRIOR)
        for k in range(1, ORDER + 1):
            with_sign, context = (Window.partitionBy(F.substring("window", start, length)) for start, length in ((-k - 1, k + 1), (-k - 1, k)))
            seen = seen.withColumn(f"chance_{label}", chance)
            chance = (F.sum(label).over(with_sign) + PRIOR * F.col(f"chance_{label}")) / (F.sum(label).over(context) + PRIOR)
        seen = seen.withColumn(f"chance_{label}", chance)
    return seen.select("window", (F.log("chance_allow") - F.log("chance_block")).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """Where the mean share of rightly allowed and rightly blocked names is highest."""
    bins = scored.groupBy(F.floor(F.col("score") * 50).alias("bin")).agg(
        F.count_if(F.col("label") == "allow").alias("allow"), F.count_if(F.col("label") == "block").alias("block")
    )
    rows = sorted(bins.collect())  # a ratio of smoothed chances stays within some hundred bins
    allow, block = sum(r.allow for r in rows), sum(r.block for r in rows)
    if not allow or not block:
        return 0.0
    best, at, allowed, blocked, before = 0.0, 0.0, allow, 0, rows[0].bin
    for row in rows:
        if allowed / allow + blocked / block > best:
            best, at = allowed / allow + blocked / block, (before + row.bin) / 100  # halfway over a gap
        allowed, blocked, before = allowed - row.allow, blocked + row.block, row.bin + 1
    return at


def judge_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: dict[str, str] = RULES) -> DataFrame:
    """One row per row of ``pages``: its id, ``host``, ``path``, the ``rule``
    that fits (else null), the ``verdict`` and the models' ``score``.

    A null URL or one without ``://`` has an empty host and path, fits no rule
    and is judged by the models like any other.  If the rules allow or block
    no URL at all, the threshold is 0.  Other columns are not read.
    """
    spark = pages.sparkSession
    work = new_work_dir(spark, "url-filter")
    urls = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("_url"))
    host, path = host_and_path(F.col("_url"))
    judged = urls.select("id", host.alias("host"), path.alias("path")).withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*[F.when(F.col("rule") == rule, v) for rule, v in rules.items()], F.lit(None).cast("string"))
    judged = judged.withColumn("label", verdict).withColumn("name", F.concat("host", "path"))

    names = judged.select("name", "label").distinct()  # the same name always fits the same rule
    kept_out = F.pmod(F.xxhash64("name"), F.lit(5)) == 0
    _ratios(_windows(names.withColumn("label", F.when(~kept_out, F.col("label"))))).write.parquet(f"{work}/ratios")
    ratios = spark.read.parquet(f"{work}/ratios")
    _windows(names).join(ratios, "window").groupBy("name", "label").agg(F.avg("ratio").alias("score")).write.parquet(f"{work}/scores")
    scores = spark.read.parquet(f"{work}/scores")
    least = _threshold(scores.where(kept_out & F.col("label").isNotNull()))
    by_model = F.when(F.col("score") >= least, "allow").otherwise("block")
    return judged.join(scores.select("name", "score"), "name").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("label", by_model).alias("verdict"), "score"
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts on the URLs of all pages."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))
