"""URL filters: rules by host and path, and boosted trees for the rest.

Rules say what is wanted from a site, not what a bad URL looks like, so the trees
learn from words in host names that tell unwanted sites. The words only label what
is learned from; the trees see lexical features: lengths, depth, digits, hyphens,
entropy, numbers of parameters, and how common unwanted sites are under the last
part of the host. That share is drawn towards the one of all URLs, so that the trees
judge a URL by its own looks and find hosts like the listed ones anywhere.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteostar.llm.common import bind, broadcast_if_small, lower_ascii
from meteostar.sources.tables import materialize

FEATURES = (
    "url_length", "host_length", "path_length", "host_labels", "depth", "digit_ratio",
    "hyphens", "parameters", "has_fragment", "host_entropy", "suffix_share", "suffix_size",
)
#: Share of the weight that a leaf of the trees has at least, so that a few unlisted hosts are judged like their neighbours.
LEAF_SHARE = 0.05
#: So many hosts with the share of all are added to each suffix.
SUFFIX_PRIOR = 100.0
#: Whole words of host names, between anything but letters, that tell an unwanted site.
UNWANTED = (
    "ads adult bet bets betting casino casinos escort escorts gambling jackpot lottery malware phishing pills poker "
    "porn sex slots spam viagra warez xxx"
).split()


def host(url: Column) -> Column:
    """What follows the first :// up to / ? # or the end, A-Z in lower case; empty without ://."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ? # or the end; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(hosts: Column, paths: Column, rules: dict[str, str]) -> Column:
    """The longest rule (host and path in one, as `example.com/de/`) that fits, else null.

    A rule fits its host and all subdomains if the path starts with its own.
    """

    def fits(rule: str) -> Column:
        own_host, slash, own_path = rule.partition("/")
        return ((hosts == own_host) | hosts.endswith("." + own_host)) & paths.startswith(slash + own_path)

    longest_first = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in longest_first), F.lit(None).cast("string"))


def entropy(text: Column) -> Column:
    """Bits per character of a text's own character frequencies; 0 for an empty one."""
    size = F.length(text)

    def bits(characters: Column) -> Column:
        shares = F.transform(
            F.array_distinct(characters),
            lambda c: F.size(F.filter(characters, lambda x: x == c)) / F.size(characters),
        )
        return F.aggregate(shares, F.lit(0.0), lambda total, share: total - share * F.log2(share))

    return F.when(size > 0, bind(F.split(text, "(?!^)"), bits)).otherwise(0.0)


def lexical_features(urls: DataFrame) -> DataFrame:
    """The rows of (url, host, path, ...) with every feature."""
    url = F.coalesce("url", F.lit(""))
    query = F.regexp_extract(url, r"(?s)\?([^#]*)", 1)
    return urls.withColumns({
        "url_length": F.length(url),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_labels": F.size(F.split("host", r"\.")),
        "depth": F.size(F.filter(F.split("path", "/"), lambda part: part != "")),
        "digit_ratio": F.length(F.regexp_replace(url, "[^0-9]", "")) / F.greatest(F.length(url), F.lit(1)),
        "hyphens": F.length("host") - F.length(F.replace("host", F.lit("-"), F.lit(""))),
        "parameters": F.size(F.filter(F.split(query, "&"), lambda part: part != "")),
        "has_fragment": url.contains("#").cast("int"),
        "host_entropy": entropy(F.col("host")),
    })


def unwanted(hosts: Column) -> Column:
    """Whether a host in lower case has one of the UNWANTED words."""
    return hosts.rlike(rf"(?<![a-z])({'|'.join(UNWANTED)})(?![a-z])")


def suffix(hosts: Column) -> Column:
    """What follows a host's last dot, or all of it."""
    return F.substring_index(hosts, ".", -1)


def suffix_statistics(learned: DataFrame) -> DataFrame:
    """suffix, suffix_share and suffix_size (log of its hosts) of (host, label, weight) rows; the row of suffix null is for all others."""
    bad, size = F.sum(F.col("label") * F.col("weight")), F.sum("weight")
    every = learned.agg((bad / size).alias("share")).select(F.coalesce("share", F.lit(0.0)).alias("share")).first()["share"]
    found = learned.groupBy(suffix(F.col("host")).alias("suffix")).agg(
        ((bad + SUFFIX_PRIOR * every) / (size + SUFFIX_PRIOR)).alias("suffix_share"), F.log1p(size).alias("suffix_size")
    )
    return found.unionAll(learned.sparkSession.range(1).select(F.lit(None).cast("string"), F.lit(every), F.lit(0.0)))


def with_suffix(urls: DataFrame, statistics: DataFrame) -> DataFrame:
    """The rows with the statistics of their suffix."""
    others = statistics.where("suffix is null").first()
    joined = urls.join(broadcast_if_small(statistics), suffix(F.col("host")) == F.col("suffix"), "left").drop("suffix")
    return joined.fillna({name: others[name] for name in ("suffix_share", "suffix_size")})


def with_vector(features: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)


def learning_urls(urls: DataFrame, most_hosts: int | None = None) -> DataFrame:
    """(url, host, path, label, weight) of every different URL, or of those of `most_hosts` hosts, picked by their hash.

    Labels tell hosts apart, so the URLs of a host weigh as much together as the one of another.
    """
    different = urls.where("url is not null").select("url", "host", "path", F.col("unwanted").cast("double").alias("label")).distinct()
    different = materialize(urls.sparkSession, different, "different-urls")
    hosts = different.groupBy("host").agg((1 / F.count("*")).alias("weight"))
    if most_hosts is not None:
        hosts = hosts.orderBy(F.xxhash64("host"), "host").limit(most_hosts)
    return different.join(broadcast_if_small(materialize(urls.sparkSession, hosts, "url-hosts")), "host")


def fit_trees(labelled: DataFrame, trees: int = 10, depth: int = 3) -> GBTClassificationModel:
    """Boosted trees over (features, label 1 for unwanted, weight)."""
    learner = GBTClassifier(weightCol="weight", maxIter=trees, maxDepth=depth, maxBins=32, minWeightFractionPerNode=LEAF_SHARE, seed=7, cacheNodeIds=False)
    return learner.fit(labelled)


def filter_urls(pages: DataFrame, rules: dict[str, str], fit_rows: int | None = None) -> DataFrame:
    """page_id, host, path, rule, verdict and the trees' `block_score` for each row of (page_id, url).

    `rules` maps each rule to allow or block. The verdict of a URL that a rule
    fits is the rule's; the trees decide about all others, with block from a score
    of one half. They learn what URLs with an unwanted word in their host look
    like, from all of them, or from those of `fit_rows` hosts if that is given.
    If all or none have one, the score is 1 or 0.
    """
    urls = pages.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    urls = urls.withColumns({"rule": longest_rule(F.col("host"), F.col("path"), rules), "unwanted": unwanted(F.col("host"))})
    ruled = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None).cast("string"))
    learned = learning_urls(urls, fit_rows)
    statistics = materialize(pages.sparkSession, suffix_statistics(learned), "suffixes")
    hosts = {row["label"]: row["hosts"] for row in learned.groupBy("label").agg(F.sum("weight").alias("hosts")).collect()}
    if len(hosts) == 2:
        # Hosts without a listed word may be unwanted too, so both labels weigh the same, however rare the listed ones are.
        even = F.col("weight") / F.when(F.col("label") == 1, hosts[1.0]).otherwise(hosts[0.0])
        features = with_vector(lexical_features(with_suffix(learned, statistics))).select("features", "label", even.alias("weight"))
        model = fit_trees(materialize(pages.sparkSession, features, "url-features"))
        scored = model.transform(with_vector(lexical_features(with_suffix(urls, statistics))))
        scored = scored.withColumn("block_score", vector_to_array("probability")[1])
    else:
        scored = urls.withColumn("block_score", F.lit(max(hosts, default=0.0)))
    verdict = F.coalesce(ruled, F.when(F.col("block_score") >= 0.5, "block").otherwise("allow"))
    return scored.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "block_score")
