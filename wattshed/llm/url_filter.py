"""Judging URLs by allow and block rules, however many, with built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattshed.functions.columns import ColumnOrName
from wattshed.llm.corpus import ascii_lower, null_to_empty, materialize_and_free_shuffle
from wattshed.llm.prefix_join import join_matching_prefixes

URL_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
ALLOW, BLOCK = "allow", "block"


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the deciding ``rule`` and the ``verdict`` for every row's ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains where the URL's path
    starts with its own. The longest rule wins, then that with the longer host, then block over allow. A rule
    without a path fits every path; one without a host or a known verdict is ignored.

    The host is what follows the first ``://`` up to a ``/``, ``?`` or ``#``, with A to Z in lower case. A null URL,
    or one without ``://``, has an empty host and path. Where no rule fits, ``rule`` is null and ``default`` holds.
    Ids may be null or repeated.

    Two range joins do the work: one finds the ruled hosts above each URL's host, and one the rules of each of
    those whose path the URL's starts with.
    """
    rules = materialize_and_free_shuffle(_normalize_rules(rules))
    host = extract_url_host("url").alias("host")
    path = F.regexp_extract(null_to_empty("url"), URL_HOST_PATH_PATTERN, 2).alias(
        "path"
    )
    page = F.struct(F.monotonically_increasing_id().alias("row"), "page_id", host, path)
    urls = materialize_and_free_shuffle(pages.select(page.alias("point")))

    ruled_hosts = rules.select(
        _reversed_host_key("host").alias("key"), F.col("host").alias("entry")
    ).distinct()
    under_hosts = materialize_and_free_shuffle(
        join_matching_prefixes(
            urls.withColumn("key", _reversed_host_key("point.host")), ruled_hosts
        )
    )

    name = F.concat("host", "path")
    ranked = F.struct(
        F.length(name).alias("length"),
        F.length("host").alias("depth"),
        name.alias("rule"),
        "verdict",
    )
    per_host = under_hosts.select("point", F.explode_outer("stack").alias("ruled_host"))
    fitting = join_matching_prefixes(
        per_host.select(
            "point", _path_key(null_to_empty("ruled_host"), "point.path").alias("key")
        ),
        rules.select(_path_key("host", "path").alias("key"), ranked.alias("entry")),
    )
    decided = fitting.groupBy("point").agg(
        F.max(F.try_element_at("stack", F.lit(-1))).alias("best")
    )
    verdict = F.coalesce("best.verdict", F.lit(default)).alias("verdict")
    return decided.select(
        "point.page_id", "point.host", "point.path", "best.rule", verdict
    )


def extract_url_host(url: ColumnOrName) -> Column:
    return ascii_lower(F.regexp_extract(null_to_empty(url), URL_HOST_PATH_PATTERN, 1))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    usable = rules.where((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
    targets = usable.groupBy(
        ascii_lower(F.col("host")).alias("host"), null_to_empty("path").alias("path")
    )
    return targets.agg(
        F.when(F.bool_or(F.col("verdict") == BLOCK), BLOCK)
        .otherwise(ALLOW)
        .alias("verdict")
    )


def _reversed_host_key(host: ColumnOrName) -> Column:
    """The host backwards, then a dot. That is a prefix of just the keys of the host and its subdomains."""
    return F.concat(F.reverse(host), F.lit("."))


def _path_key(host: ColumnOrName, path: ColumnOrName) -> Column:
    return F.concat(_reversed_host_key(host), F.lit("?"), path)
