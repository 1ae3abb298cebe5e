"""Allow or block URLs using pattern rules indexed by their rarest literal token.

A token is a run of ASCII letters and digits. A URL that matches a rule contains every complete
literal token in that rule, so the rule is indexed by the token that appears in the fewest URLs.
URLs are joined to rules on token, and regular expressions are evaluated only for those candidates.
Rules are stored in a DataFrame and can number in the millions.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    translate,
    when,
)

from perplake.folders import materialize
from perplake.functions.columns import ColumnOrName
from perplake.llm.columns import unique_column_name
from perplake.operators.frames import create_local_df

RULE_SCHEMA = "verdict string, host string, path string, priority int"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = r"[A-Za-z0-9]+"
_WHOLE_TOKEN_PATTERN = rf"(?<![A-Za-z0-9*]){_TOKEN_PATTERN}(?![A-Za-z0-9*])"
_TOKEN_BOUNDARY_PATTERN = r"(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"
# Added to every URL. Rules with no complete literal token are indexed by this one.
_MATCH_ALL_TOKEN = ""


class Rule(NamedTuple):
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``.

    In both patterns, ``*`` matches any characters in that component and ``^`` a token boundary.
    """

    verdict: str
    host: str
    path: str = ""
    priority: int = 0


def create_rules_df(spark: SparkSession, rules: Sequence[Rule]) -> DataFrame:
    return create_local_df(spark, rules, RULE_SCHEMA)


def apply_url_rules(
    df: DataFrame, rules: DataFrame, *, url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule`` with its ``priority``, and the ``verdict``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased,
    and the path continues up to ``?`` or ``#``. Both are empty for a null URL or one without
    ``://``. The highest priority wins, then the longest rule; remaining ties go to ``block``, then
    to the rule that sorts last. If no rule matches, ``rule`` is null and the verdict is ``default``.

    All rows are preserved, including duplicates. Existing columns with these names are replaced.

    Args:
        rules: Rules with ``RULE_SCHEMA``. A null host or path matches anything, and a null priority
            defaults to 0.
    """
    url = coalesce(url_column, lit(""))
    host = _lower_ascii(regexp_extract(url, _HOST_PATH_PATTERN, 1))
    path = regexp_extract(url, _HOST_PATH_PATTERN, 2)
    addresses = df.select(concat(host, path).alias("address")).distinct()
    distinct_tokens = array_distinct(
        regexp_extract_all("address", lit(_TOKEN_PATTERN), 0)
    )
    url_tokens = addresses.withColumn(
        "token", explode(array_append(distinct_tokens, _MATCH_ALL_TOKEN))
    )

    matches = url_tokens.join(
        materialize(index_rules(rules, url_tokens)), "token"
    ).filter(regexp_like("address", col("regex")))
    precedence = struct("priority", length("rule").alias("length"), "verdict", "rule")
    best_matches = materialize(
        matches.groupBy("address").agg(F.max(precedence).alias("winner"))
    )

    address_col = unique_column_name(df, "address")
    match_col = unique_column_name(df, "winner")
    parsed = df.withColumns(
        {"host": host, "path": path, address_col: concat(host, path)}
    )
    result_columns = {
        "rule": col(match_col)["rule"],
        "priority": col(match_col)["priority"],
        "verdict": coalesce(col(match_col)["verdict"], lit(default)),
    }
    joined = parsed.join(best_matches.toDF(address_col, match_col), address_col, "left")
    return joined.withColumns(result_columns).drop(address_col, match_col)


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex`` and its least frequent ``token`` in ``url_tokens``."""
    host = _lower_ascii(coalesce("host", lit("*")))
    path = coalesce("path", lit(""))
    subdomain_prefix = when(host.startswith("*"), r"(?s)\A").otherwise(
        r"(?s)\A(?:[^/]*\.)?"
    )
    regex = concat(
        subdomain_prefix,
        _wildcard_to_regex(host, "[^/]*"),
        lit(r"(?=/|\z)"),
        _wildcard_to_regex(path, ".*"),
    )
    # The end of the host is a token boundary. The end of the path is not, as it is only a prefix.
    full_pattern = concat(host, lit("^"), path, lit("*"))
    candidate_tokens = rules.select(
        concat(host, path).alias("rule"),
        "verdict",
        coalesce("priority", lit(0)).alias("priority"),
        regex.alias("regex"),
        explode_outer(
            regexp_extract_all(full_pattern, lit(_WHOLE_TOKEN_PATTERN), 0)
        ).alias("token"),
    )
    token_sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        candidate_tokens.join(url_tokens.groupBy("token").count(), "token", "left")
        .groupBy("rule", "verdict", "priority", "regex")
        .agg(
            coalesce(F.min(token_sort_key)["token"], lit(_MATCH_ALL_TOKEN)).alias(
                "token"
            )
        )
    )


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    escaped = regexp_replace(pattern, r"[\p{Punct}&&[^*^]]", r"\\$0")
    with_boundaries = replace(escaped, lit("^"), lit(_TOKEN_BOUNDARY_PATTERN))
    return replace(with_boundaries, lit("*"), lit(wildcard_regex))


def _lower_ascii(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
