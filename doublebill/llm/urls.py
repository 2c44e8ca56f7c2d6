"""URL filtering with an inverted index of rules.

Each rule is indexed by whichever of its literal tokens appears in the fewest URLs. An equi-join on a URL's tokens finds
its candidate rules, and regular expressions are evaluated only for those candidates. Rules are DataFrames, so a
blocklist can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    isnotnull,
    length,
    lit,
    min_by,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    struct,
    translate,
    when,
)

from doublebill.llm.texts import text_or_empty
from doublebill.operators.skew import join_evenly
from doublebill.scratch import materialize_with_size

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)"
_TOKEN_PATTERN = "[a-z0-9]+"
# A token next to a wildcard may match only part of a URL token, so it cannot be used as a join key.
_WHOLE_TOKEN_PATTERN = r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"
# Sentinel token added to every URL. It is the join key for rules without a whole token.
_MATCH_ALL_TOKEN = ""


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from a DataFrame of ``verdict``, ``host`` and ``path``. Each rule's name is its host plus its path.

    A rule matches URLs on that host or its subdomains whose path starts with ``path``. Paths are compared exactly, and
    a null path is treated as empty. Rows without a host are dropped.
    """
    host = _lower_ascii(col("host"))
    path = text_or_empty("path")
    regex = concat(
        lit(r"\A(?:[^/]*\.)?"),
        _escape_regex(host),
        lit(r"(?=/|\z)"),
        _escape_regex(path),
    )
    name = concat(host, path)
    wildcard_pattern = when(path == "", host).otherwise(
        concat(_lower_ascii(name), lit("*"))
    )
    return _build_rules(sites.filter(host != ""), True, name, regex, wildcard_pattern)


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from a DataFrame of ``verdict`` and ``pattern``, using Adblock-style filter syntax.

    A pattern matches anywhere in the URL, ignoring ASCII case. ``*`` matches any text and ``^`` matches a token
    boundary. A leading ``||`` anchors the pattern to the start of the host or one of its labels, and ``|`` at either
    end anchors it to that end of the URL. Rows without a pattern are dropped.
    """
    pattern = _lower_ascii(col("pattern"))
    body = _escape_regex(regexp_replace(pattern, r"\A\|\|?|\|\z", ""))
    body = replace(body, lit(r"\*"), lit(".*"))
    body = replace(body, lit(r"\^"), lit(r"(?:[^a-z0-9]|\A|\z)"))
    has_start_anchor = pattern.startswith("|")
    has_end_anchor = pattern.rlike(r"[^|]\|\z")
    host_anchor = r"\A[^/?#]*://(?:[^/?#]*[.@])?"
    prefix = (
        when(pattern.startswith("||"), host_anchor)
        .when(has_start_anchor, r"\A")
        .otherwise("")
    )
    regex = concat(lit("(?s)"), prefix, body, when(has_end_anchor, r"\z").otherwise(""))
    wildcard_pattern = concat(
        when(has_start_anchor, "").otherwise("*"),
        pattern,
        when(has_end_anchor, "").otherwise("*"),
    )
    return _build_rules(
        patterns.filter(pattern != ""), False, col("pattern"), regex, wildcard_pattern
    )


def index_rules(rules: DataFrame, urls: DataFrame, url_col: str = "url") -> DataFrame:
    """Assign each distinct rule an index ``token``: the least frequent in ``urls``, with ties going to the longest."""
    rule_tokens = materialize_with_size(
        rules.withColumn("token", explode("tokens")).drop("tokens")
    )
    url_tokens_df = urls.select(explode(_tokenize_url(url_col)).alias("token"))
    counts_df = (
        url_tokens_df.join(
            rule_tokens.as_lookup(rule_tokens.table.select("token")),
            "token",
            "left_semi",
        )
        .groupBy("token")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    candidates_df = rule_tokens.table.join(
        rule_tokens.as_lookup(counts_df), "token", "left"
    )
    return candidates_df.groupBy("is_site", "name", "verdict", "regex").agg(
        min_by("token", sort_key).alias("token")
    )


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Classify each URL against a union of rules from :func:`build_site_rules` and :func:`build_pattern_rules`.

    Returns the id, ``host``, ``path``, the best matching site ``rule``, the ``verdict`` and the best matching
    ``pattern``. The longest rule of each type wins, with ties going to block rules and then to the last name in sort
    order. The verdict comes from the site rule, falling back to the pattern rule and then to ``default``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path follows it up to
    ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. URLs are never truncated. Rows are deduplicated
    by id and URL, null ids are treated like any other id, other columns are ignored, and empty input gives empty
    output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW} or {BLOCK}")
    urls_df = pages.select(col(id_col).alias("id"), text_or_empty(url_col).alias("url"))
    rule_index = materialize_with_size(index_rules(rules, urls_df))
    host = _lower_ascii(regexp_extract("url", _URL_PARTS_PATTERN, 1))
    path = regexp_extract("url", _URL_PARTS_PATTERN, 2)
    target = when(col("is_site"), concat(host, path)).otherwise(
        _lower_ascii(col("url"))
    )
    # A regex stored in a column is recompiled for every row, so prefilter site rules with a substring check.
    is_candidate = isnotnull("regex") & (~col("is_site") | target.contains(col("name")))
    is_match = is_candidate & regexp_like(target, col("regex"))
    precedence = when(col("fits"), struct(length("name"), "verdict", "name"))
    url_tokens_df = urls_df.withColumn(
        "token", explode(array_append(_tokenize_url("url"), _MATCH_ALL_TOKEN))
    )
    best_matches_df = (
        join_evenly(url_tokens_df, rule_index, "token", "left")
        .withColumn("fits", is_match)
        .filter((col("token") == _MATCH_ALL_TOKEN) | col("fits"))
        .groupBy("id", "url")
        .agg(
            F.max(when(col("is_site"), precedence)).alias("site"),
            F.max(when(~col("is_site"), precedence)).alias("other"),
        )
    )
    verdict = coalesce("site.verdict", "other.verdict", lit(default))
    classified_df = best_matches_df.select(
        "id", host, path, "site.name", verdict, "other.name"
    )
    return classified_df.toDF(id_col, "host", "path", "rule", "verdict", "pattern")


def _build_rules(
    df: DataFrame, is_site: bool, name: Column, regex: Column, wildcard_pattern: Column
) -> DataFrame:
    """Build rule rows. ``wildcard_pattern`` is the lowercased rule text, with ``*`` wherever the URL may continue."""
    tokens = array_distinct(
        regexp_extract_all(wildcard_pattern, lit(_WHOLE_TOKEN_PATTERN), 0)
    )
    tokens = when(size(tokens) > 0, tokens).otherwise(array(lit(_MATCH_ALL_TOKEN)))
    invalid_verdict_error = raise_error(
        concat(lit(f"the verdict must be {ALLOW} or {BLOCK} in the rule "), name)
    )
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        invalid_verdict_error
    )
    rules_df = df.select(lit(is_site), name, verdict, regex, tokens)
    return rules_df.toDF("is_site", "name", "verdict", "regex", "tokens")


def _tokenize_url(url_col: str) -> Column:
    return array_distinct(
        regexp_extract_all(_lower_ascii(col(url_col)), lit(_TOKEN_PATTERN), 0)
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
