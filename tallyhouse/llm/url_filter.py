"""Allowing and blocking URLs by rules on host and path, with built-in functions only.

Testing every rule against every URL would be a cross join. Instead each URL is expanded into the
expressions that a fitting rule could be: a suffix of its host followed by a prefix of its path.
These meet the rules in an equi-join on the first four bytes of their SHA-256, the full digests
confirm a match, and the most specific rule wins.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    expr,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    translate,
    unhex,
    when,
)

from tallyhouse.llm.lineage import with_row_id
from tallyhouse.operators.joins import Lookup, join_lookup

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _extract_url_part(group: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), HOST_AND_PATH_PATTERN, group)


def _sha256_digest(expression: str) -> Column:
    return unhex(sha2(expression, 256))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """The rules that can fit a URL, with lower-case hosts and no null paths."""
    tidy = rules.select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    well_formed = col("host").rlike(r"\A[^/]+\z") & substring("path", 1, 1).isin(
        "", "/"
    )
    return tidy.filter(well_formed & col("verdict").isin(ALLOW, BLOCK))


def _build_rule_index(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Each rule's hash prefix, its digest, and a struct that is greater for the stronger rule."""
    precedence = struct(F.length("rule"), F.length("host"), "verdict", "rule")
    return rules.withColumn("rule", concat("host", "path")).select(
        substring(_sha256_digest("rule"), 1, prefix_bytes).alias("prefix"),
        _sha256_digest("rule").alias("rule_digest"),
        precedence.alias("precedence"),
    )


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """A row per ``expression`` of a URL that has the shape of some rule, or one with null.

    A shape is a number of host labels and a path length. Rules come in few shapes, so even a URL
    of thousands of labels and folders has few expressions, and none that could match is left out.
    """
    labels = size(split("host", r"\."))
    length = F.length("path")
    shapes = rules.agg(
        collect_set(struct(labels.alias("labels"), length.alias("length")))
    )
    sized = urls.withColumns(
        {"labels": labels, "length": length, "shapes": shapes.scalar()}
    )

    def fits(shape: Column) -> Column:
        return (shape["labels"] <= col("labels")) & (shape["length"] <= col("length"))

    suffix = expr("substring_index(host, '.', -shape.labels)")
    return sized.withColumn("shape", explode_outer(F.filter("shapes", fits))).select(
        *urls.columns, concat(suffix, left("path", "shape.length")).alias("expression")
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """``page_id``, ``host``, ``path``, the deciding ``rule`` and the ``verdict`` of each page.

    ``pages`` has ``page_id`` and ``url``. The host follows the first ``://`` up to ``/``, ``?`` or
    ``#``, with A-Z lower-cased, and the path follows it up to ``?`` or ``#``. Both are empty if
    the URL is null or has no ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if
    the URL's path starts with the rule's; a null or empty path fits every path. The longest rule
    wins, then the longer host, then ``block``. Without one, ``rule`` is null and the verdict is
    ``default``. Rules without a host or a known verdict are ignored.

    Every row gets a result of its own, also with a null or repeated ``page_id``.
    """
    usable = Lookup.of(_normalize_rules(rules))
    entries = usable.view(lambda rows: _build_rule_index(rows, prefix_bytes))
    parts = pages.select(
        "page_id",
        _lower_ascii(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    urls = with_row_id(parts)

    probes = _expand_url_expressions(urls, usable.rows).withColumn(
        "digest", _sha256_digest("expression")
    )
    probes = probes.withColumn("prefix", substring("digest", 1, prefix_bytes))
    matched = join_lookup(probes.drop("expression"), entries, ["prefix"], "left")
    confirmed = when(col("digest") == col("rule_digest"), col("precedence"))
    best = matched.groupBy(*urls.columns).agg(F.max(confirmed).alias("best"))
    return best.select(
        *parts.columns,
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict")
    )
