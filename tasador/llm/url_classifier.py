"""URL filter: explicit rules first, then a classifier for all other addresses.

The classifier is a logistic regression on hashed character n-grams of host and path.  It
is trained from a small table of labelled addresses.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A rule is (verdict, host and path prefix).
RULES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
         ("allow", "com/fr/"), ("block", "com/de/")]

# Host and path words of made-up addresses that are labelled for training.  Every unwanted
# word is paired with every prefix and page below, as is every plain word.
UNWANTED = ["casino-royal", "pills-direct", "spam-mail", "ad-server", "adult-chat", "sport-bets",
            "poker-bonus", "xxx-cams", "click-tracker", "loan-offers", "slots-online",
            "pills-shop", "win-prizes", "farm-of-links", "free-money", "cheap-watches"]
PLAIN = ["library", "theatre", "nation", "another", "thermal", "weather", "museum", "thinker",
         "garden", "recipes", "history", "southern", "school", "station", "thirteenth",
         "mountain", "riverside", "anderson", "edition", "thousand"]
PREFIXES = ["", "www.", "blog.", "m."]
PAGES = [".example.com/en/12", ".example.net/fr/345.html", ".example.org/de/7/",
         ".example.net/es/901"]

FEATURES = 1 << 14


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z in
    lower case; empty for a null or an address without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                  "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for a null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule whose host is this one or a parent domain of it and whose path the
    address begins with, as struct ``(rule, verdict)``; null if none fits."""
    fits = []
    for verdict, rule in sorted(rules, key=lambda r: (-len(r[1]), r[1])):
        domain, slash, rest = rule.partition("/")
        fits.append(F.when(((host == domain) | host.endswith(f".{domain}"))
                           & path.startswith(slash + rest),
                           F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _with_features(df: DataFrame) -> DataFrame:
    """Add ``features``: hashed runs of 3 to 5 characters of host and path, each marked."""
    def grams(text: Column, mark: str, size: int) -> Column:
        whole = F.concat(F.lit("^"), text, F.lit("$"))
        return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(whole) - size + 1)),
                           lambda i: F.concat(F.lit(mark), F.substring(whole, i, F.lit(size))))

    path = F.regexp_replace("path", "[0-9]+", "0")
    found = F.concat(*[grams(F.col("host"), "h", n) for n in (3, 4, 5)],
                     *[grams(path, "p", n) for n in (3, 4)])
    return HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams",
                     outputCol="features").transform(df.withColumn("grams", found))


def labelled_urls(spark: SparkSession) -> DataFrame:
    """The training table: ``url`` and ``label`` (1: unwanted)."""
    rows = [(f"https://{prefix}{word}{page}", float(label))
            for label, words in ((1, UNWANTED), (0, PLAIN))
            for word in words for prefix in PREFIXES for page in PAGES]
    items = F.array(*[F.struct(F.lit(u).alias("url"), F.lit(y).alias("label")) for u, y in rows])
    return spark.range(1).select(F.inline(items))


def fit_url_classifier(labelled: DataFrame) -> LogisticRegressionModel:
    """Train on ``(url, label)``; the table should be small."""
    rows = labelled.select("label", url_host(F.col("url")).alias("host"),
                           url_path(F.col("url")).alias("path"))
    return LogisticRegression(maxIter=50, regParam=0.01, standardization=False).fit(
        _with_features(rows).select("label", "features").coalesce(1))


def judge_urls(pages: DataFrame, model: LogisticRegressionModel,
               rules: Sequence[tuple[str, str]] = tuple(RULES)) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every row.

    The longest fitting rule decides, else the classifier.  A null url, or one without
    ``://``, has an empty host and path and is judged as such.  Null and repeated ids are
    returned as they are; an empty table gives an empty result; other columns are ignored.
    """
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"),
                        url_path(F.col("url")).alias("path"))
    judged = model.transform(_with_features(rows))
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    return judged.select(
        "page_id", "host", "path", rule["rule"].alias("rule"),
        F.coalesce(rule["verdict"], F.when(F.col("prediction") > 0.5, "block").otherwise("allow"))
        .alias("verdict"))
