"""URL allow/block filtering with pattern rules, implemented in pure Spark SQL.

Rules match against a URL's host, path and query. In a pattern, a leading ``||`` anchors to the
start of the host or one of its labels, ``*`` matches any text, and ``^`` matches the end of the
input or a character other than an ASCII letter or digit. Everything else is literal.

A token is a run of ASCII letters and digits. Each rule is indexed by one token that every matching
URL must contain, choosing the least frequent one in the input URLs. An equi-join on token finds the
candidate rules for each URL, and only those rules' regular expressions are evaluated.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    translate,
    when,
)

from holdfast.execution import materialize
from holdfast.operators.joins import join_lookup_table

ALLOW = "allow"
BLOCK = "block"

# Catch-all token added to every URL. Rules without a complete token are indexed under it.
ANY_URL = ""
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_COMPLETE_TOKEN = r"(?<=[^A-Za-z0-9*])[A-Za-z0-9]+(?=[^A-Za-z0-9*])"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class Rule(NamedTuple):
    """One row of a rule table. Hosts in patterns must be lowercase."""

    rule: str
    pattern: str
    action: str
    priority: int = 0


def site_rule(action: str, host: str, path: str, priority: int = 0) -> Rule:
    """Create a rule matching the ``path`` prefix on a host and its subdomains."""
    return Rule(host + path, f"||{host}{path}", action, priority)


def rule_table(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    """Build a DataFrame from a short rule list. Load long lists from files with the same schema."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    schema = (
        "array<struct<rule: string, pattern: string, action: string, priority: int>>"
    )
    return spark.range(1, numPartitions=1).select(inline(rows.cast(schema)))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Add or replace ``host``, ``path``, the matched ``rule``, its ``priority`` and ``verdict``.

    The host follows the first ``://``, with A-Z lowercased. Matching rules take precedence by
    highest priority, then longest pattern, then block over allow, then descending name. If no rule
    matches, rule and priority are null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. Rules with a null pattern or
    action are ignored. Every row of ``pages`` is returned once, and either input may be empty.
    """
    host, path, query = (
        coalesce(regexp_extract("url", _URL_PARTS, group), lit(""))
        for group in (1, 2, 3)
    )
    host = translate(host, _UPPER_CASE, _UPPER_CASE.lower())
    address = concat(host, path, query)

    addresses = materialize(pages.select(address.alias("address")).distinct())
    matches = candidate_rules(addresses, rules).filter(regexp_like("address", "regex"))
    precedence = struct("priority", length("pattern").alias("length"), "action", "rule")
    best_matches = matches.groupBy("address").agg(F.max(precedence).alias("best"))
    best_matches = best_matches.select(
        "address", "best.rule", "best.priority", col("best.action").alias("verdict")
    )
    parsed = pages.withColumns({"host": host, "path": path})
    classified = join_lookup_table(
        parsed, materialize(best_matches), {"address": address}
    )
    return classified.withColumn("verdict", coalesce("verdict", lit(default)))


def candidate_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``address`` to its candidate rules and their ``regex`` by token."""
    token_array = array_union(split("address", "[^A-Za-z0-9]+"), array(lit(ANY_URL)))
    tokens = addresses.select("address", explode(token_array).alias("token"))
    index = materialize(_build_rule_index(rules, tokens.groupBy("token").count()))
    return join_lookup_table(tokens, index, {"token": col("token")}, "inner")


def _build_rule_index(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its least frequent required ``token``."""
    rules = rules.select(*Rule._fields).dropna(subset=["pattern", "action"])
    required_tokens = regexp_extract_all("pattern", lit(_COMPLETE_TOKEN), 0)
    rule_tokens = rules.withColumn("token", explode_outer(required_tokens))
    matched_counts = materialize(
        token_counts.join(rule_tokens.select("token").distinct(), "token")
    )
    rule_tokens = join_lookup_table(
        rule_tokens, matched_counts, {"token": col("token")}
    )

    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    rarest_token = coalesce(min_by("token", sort_key), lit(ANY_URL))
    indexed = rule_tokens.groupBy(*Rule._fields).agg(rarest_token.alias("token"))
    return indexed.withColumn("regex", _to_regex(col("pattern")))


def _to_regex(pattern: Column) -> Column:
    body = regexp_replace(pattern, r"^\|\|", "")
    body = regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = regexp_replace(body, r"\*+", ".*")
    body = replace(body, lit("^"), lit(r"(?:[^A-Za-z0-9]|\z)"))
    host_anchor = when(pattern.startswith("||"), r"\A(?:[^/?]*\.)?").otherwise("")
    return concat(lit("(?s)"), host_anchor, body)
