"""URL allowlists and blocklists, matched by an equi-join on short hash prefixes.

Each URL is expanded into the host suffixes and path prefixes that a rule could match. These are
joined to the rules on the first four bytes of their SHA-256, and the full digest confirms a match.
The work per URL therefore does not grow with the number of rules, and the rule table can be any size.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    explode,
    left,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from tickwright.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"
MAX_BROADCAST_BYTES = 16 << 20


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return _lower_ascii(coalesce(regexp_extract(url, "://([^/?#]*)", 1), lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, up to ``?`` or ``#``. Like the host, it is empty if there is no ``://``."""
    return coalesce(regexp_extract(url, "://[^/?#]*([^?#]*)", 1), lit(""))


def apply_url_rules(
    rows: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add the ``host``, ``path``, best matching ``rule`` and ``verdict`` for each row's ``url``.

    Rules follow ``RULE_SCHEMA``. A rule matches its host and all subdomains if its path is a prefix
    of the URL's. The longest rule takes precedence, then the longer host, then block over allow. If
    no rule matches, as for a null or malformed URL, ``rule`` is null and the verdict is ``default``.
    Rules with no host or an unknown verdict are ignored, and a null path is treated as empty.
    Duplicate rows are preserved, and existing columns with the four output names are replaced.
    """
    rules = _hash_rules(rules)
    # Both sets are bounded by the length of the longest rule.
    host_depths, path_lengths, estimated_bytes = rules.select(
        collect_set("depth"), collect_set("length"), F.sum(octet_length("rule") + 100)
    ).first()
    rules = rules.select("prefix", col("digest").alias("rule_digest"), "choice")
    if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES:
        rules = broadcast(rules)

    url = col("url").cast("string")
    row_struct = struct("*").alias("row")
    rows = rows.drop("host", "path", "rule", "verdict")
    parsed = rows.select(
        row_struct, url_host(url).alias("host"), url_path(url).alias("path")
    )
    lookup_keys = _generate_lookup_keys(
        parsed.select("host", "path").distinct(), host_depths, path_lengths
    )
    candidates = lookup_join(lookup_keys, rules, ["prefix"], "left")
    confirmed_match = when(col("digest") == col("rule_digest"), col("choice"))
    best_matches = (
        candidates.groupBy("host", "path")
        .agg(F.max(confirmed_match).alias("choice"))
        .dropna()
    )
    verdict = coalesce("choice.verdict", lit(default)).alias("verdict")
    joined = lookup_join(parsed, best_matches, ["host", "path"], "left")
    return joined.select("row.*", "host", "path", "choice.rule", verdict)


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    rule = concat(host, path)
    precedence = F.length(rule), F.length(host), col("verdict") == BLOCK
    return rules.filter((host != "") & col("verdict").isin(ALLOW, BLOCK)).select(
        *_hashes(host, path),
        rule.alias("rule"),
        size(split(host, r"\.")).alias("depth"),
        F.length(path).alias("length"),
        struct(*precedence, rule.alias("rule"), "verdict").alias("choice"),
    )


def _generate_lookup_keys(
    urls: DataFrame, host_depths: list[int], path_lengths: list[int]
) -> DataFrame:
    """Hash each URL's host suffixes and path prefixes at the depths and lengths the rules use."""
    host_depths, path_lengths = (
        lit(sorted(sizes)).cast("array<int>") for sizes in (host_depths, path_lengths)
    )
    suffixes = transform(
        host_depths,
        lambda depth: call_function("substring_index", col("host"), lit("."), -depth),
    )
    prefixes = transform(path_lengths, lambda length: left("path", length))
    expanded = urls.withColumn("host_suffix", explode(array_distinct(suffixes)))
    expanded = expanded.withColumn("path_prefix", explode(array_distinct(prefixes)))
    return expanded.select(
        "host", "path", *_hashes(col("host_suffix"), col("path_prefix"))
    )


def _hashes(host: Column, path: Column) -> tuple[Column, Column]:
    # Hosts never contain "#", so different (host, path) pairs cannot produce the same string.
    digest = sha2(concat_ws("#", host, path), 256)
    prefix = conv(substring(digest, 1, 8), 16, 10).cast("long")
    return prefix.alias("prefix"), unhex(digest).alias("digest")


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
