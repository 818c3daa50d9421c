"""Filter URLs with an allow/block list and association rules mined from labelled URLs."""

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    element_at,
    explode,
    expr,
    left,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
)

from gaugeline.llm.frames import broadcast_if_small, unique_column_name
from gaugeline.parallel import spread
from gaugeline.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"

# FP-growth enumerates every frequent subset of a URL's tokens, which is exponential in the token
# count. Above this limit, a level-wise search finds the same rules.
_FP_GROWTH_TOKENS = 10


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return _ascii_lower(_extract_url_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def url_tokens(url: Column) -> Column:
    """Extract distinct alphabetic tokens, prefixed by URL part: ``host:casino``, ``query:ref``."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = regexp_extract_all(
            lower(_extract_url_part(url, group)), lit(r"\p{L}+"), 0
        )
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    tokens = concat(
        tokenize_part("host", 1), tokenize_part("path", 2), tokenize_part("query", 3)
    )
    return sort_array(array_distinct(tokens))


def mine_block_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.005,
    min_count: int = 10,
    min_confidence: float = 0.9,
) -> DataFrame:
    """Mine token itemsets that predict blocking, as ``pattern``, ``support`` and ``confidence``.

    FP-growth generates candidates that are frequent among blocked URLs. Each is then counted over
    all labelled URLs: ``support`` is the number of blocked URLs that match, and ``confidence`` is
    their fraction of all matches. A rule is pruned if a more general rule subsumes it, or if it
    misses the thresholds on the URLs that no higher-ranked rule covers (Liu, Hsu and Ma 1998).
    ``anchor`` is the pattern's rarest token, used as its join key.

    All frequent tokens of every URL are considered, and pattern length is unlimited. Tokens that
    always co-occur are represented by the lexicographically last one. If blocked URLs still have
    too many tokens, a level-wise search replaces FP-growth and gives the same result.

    URLs are deduplicated per label. Null URLs and labels are ignored. No rules are returned unless
    both labels are present.

    Args:
        labelled_urls: DataFrame with ``url`` and the boolean ``blocked``.
        min_support: Minimum fraction of blocked URLs that a rule must cover.
        min_count: Minimum number of blocked URLs that a rule must cover.
        min_confidence: Minimum confidence of a rule.
    """
    deduped = (
        labelled_urls.select("url", col("blocked").cast("boolean")).dropna().distinct()
    )
    urls = deduped.select(url_tokens(col("url")).alias("tokens"), "blocked")
    urls = materialize(urls.withColumn("key", xxhash64("tokens")))
    count_aggs = count_if("blocked").alias("support"), count("*").alias("n")
    n_blocked, n_urls = urls.agg(*count_aggs).first()
    min_blocked = max(min_count, min_support * n_blocked, 1)
    confidence = col("support") / col("n")

    is_frequent = col("support") >= min_blocked
    is_strong = is_frequent & (confidence >= min_confidence)
    is_strong &= confidence > n_blocked / max(n_urls, 1)

    tokens = urls.select(explode("tokens").alias("token"), "blocked", "key").groupBy(
        "token"
    )
    tokens = tokens.agg(
        *count_aggs, F.sum(col("key").cast("decimal(28)")).alias("fingerprint")
    )
    cooccurring = tokens.filter(is_frequent).groupBy("support", "n", "fingerprint")
    frequent = broadcast_if_small(
        materialize(cooccurring.agg(F.max("token").alias("token")))
    )
    urls = urls.drop("tokens").join(
        materialize(_frequent_tokens(urls, frequent)), "key"
    )
    # After dropping rare tokens most URLs share a basket, which needs to be matched only once.
    baskets = spread(materialize(urls.groupBy("tokens").agg(*count_aggs)))
    patterns = frequent.select(array("token").alias("pattern")).limit(0)
    if min_blocked <= n_blocked < n_urls:
        if baskets.filter(
            (col("support") > 0) & (size("tokens") > _FP_GROWTH_TOKENS)
        ).isEmpty():
            items = urls.filter("blocked").select(col("tokens").alias("items"))
            model = FPGrowth(minSupport=(min_blocked - 0.5) / n_blocked).fit(
                materialize(items)
            )
            patterns = model.freqItemsets.select(sort_array("items").alias("pattern"))
        else:
            patterns = _mine_levelwise(baskets, frequent, is_frequent, is_strong)

    matches = _match_rules(baskets, _with_anchor_token(patterns, frequent))
    counts = matches.groupBy("pattern", "anchor").agg(*_support_aggregates())
    strong_rules = materialize(
        counts.filter(is_strong).withColumn("confidence", confidence).drop("n")
    )
    minimal_rules = materialize(_drop_subsumed_rules(strong_rules))
    covering_rules = _count_first_matches(baskets, minimal_rules).filter(is_strong)
    return materialize(minimal_rules.join(covering_rules, "pattern", "left_semi"))


def _mine_levelwise(
    baskets: DataFrame, frequent: DataFrame, is_frequent: Column, is_strong: Column
) -> DataFrame:
    """Find every minimal strong ``pattern`` by extending weak patterns one token at a time.

    Each token of a pattern must exclude an allowed URL that the other tokens match. Otherwise the
    pattern and all its supersets do at least as well without that token, so they are safe to prune.
    """
    pattern = col("pattern")
    n_allowed = col("n") - col("support")
    level = materialize(
        frequent.select(array("token").alias("pattern"), "support", "n")
    )
    strong_patterns = level.filter(is_strong)
    while not (weak_patterns := level.filter(~is_strong)).isEmpty():
        next_tokens = F.filter("tokens", lambda token: token > element_at(pattern, -1))
        extensions = _match_rules(baskets, _with_anchor_token(weak_patterns, frequent))
        extensions = extensions.withColumn("token", explode(next_tokens))
        counts = extensions.groupBy(
            array_append(pattern, col("token")).alias("pattern")
        )
        counts = counts.agg(*_support_aggregates()).filter(is_frequent)

        subsets = explode(
            transform(pattern, lambda token: array_remove(pattern, token))
        )
        parents = weak_patterns.select(
            pattern.alias("part"), n_allowed.alias("admitted")
        )
        candidates = counts.withColumn("part", subsets).join(parents, "part")
        candidates = (
            candidates.filter(n_allowed < col("admitted"))
            .groupBy(*level.columns)
            .count()
        )
        level = materialize(
            candidates.filter(col("count") == size(pattern)).drop("count")
        )
        strong_patterns = strong_patterns.union(level.filter(is_strong))
    return strong_patterns.select("pattern")


def _with_anchor_token(patterns: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return each ``pattern`` with its rarest token as ``anchor``."""
    postings = patterns.select("pattern", explode("pattern").alias("token"))
    rarest_token = F.min(struct("n", "token")).token.alias("anchor")
    return materialize(
        postings.join(frequent, "token").groupBy("pattern").agg(rarest_token)
    )


def _drop_subsumed_rules(rules: DataFrame) -> DataFrame:
    matches = _match_rules(rules.select(col("pattern").alias("tokens")), rules)
    subsumed = matches.filter(col("tokens") != col("pattern")).select("tokens")
    return rules.join(subsumed, col("pattern") == col("tokens"), "left_anti")


def _count_first_matches(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Compute ``n`` and ``support`` per ``pattern``, counting each URL under its top-ranked rule."""
    matches = _match_rules(baskets, rules.withColumn("rank", _rank()).drop("support"))
    matches = matches.groupBy(*baskets.columns).agg(
        F.max("rank").pattern.alias("pattern")
    )
    return matches.groupBy("pattern").agg(*_support_aggregates())


def _support_aggregates() -> tuple[Column, Column]:
    return F.sum("support").alias("support"), F.sum("n").alias("n")


def _rank() -> Column:
    return struct("confidence", "support", "pattern")


def _frequent_tokens(urls: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return the frequent ``tokens`` of each ``key``, sorted lexicographically."""
    exploded = (
        urls.select("key", "tokens").distinct().withColumn("token", explode("tokens"))
    )
    sorted_tokens = sort_array(collect_list("token"))
    return (
        exploded.join(frequent, "token")
        .groupBy("key")
        .agg(sorted_tokens.alias("tokens"))
    )


def _match_rules(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each ``tokens`` basket to every rule whose pattern it contains, via an inverted index."""
    exploded = baskets.withColumn("anchor", explode("tokens"))
    contains_pattern = size(array_except("pattern", "tokens")) == 0
    return exploded.join(broadcast_if_small(rules), "anchor").filter(contains_pattern)


def classify_urls(
    pages: DataFrame, listed_rules: DataFrame, mined_rules: DataFrame | None = None
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``mined_rule`` and ``verdict`` for each ``url``.

    A listed rule matches its host and all subdomains if its path is a prefix of the URL's path. The
    longest match becomes ``rule`` and sets the ``verdict``; ties go to the longer host, then to
    ``block``. If none matches, the URL is blocked when it has a ``mined_rule`` (the matching
    pattern with the highest confidence) and allowed otherwise.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. All rows are
    preserved, including duplicates, and empty input gives empty output. Existing columns with an
    output name are overwritten. URLs that no rule can distinguish are matched once; pages are
    shuffled only if the distinct matches are too many to broadcast.

    Args:
        pages: DataFrame with a ``url`` column.
        listed_rules: Any number of rules: ``host``, ``path`` (null matches any) and ``verdict``.
        mined_rules: The result of :func:`mine_block_rules`.
    """
    url = col("url")
    listed_col = unique_column_name()
    mined_col = unique_column_name()
    rules = _materialize_rules(listed_rules)
    stem = _url_stem(url, rules)
    joined = _join_lookup(
        pages,
        stem,
        _match_best_listed_rule(pages.select(stem.alias("stem")), rules),
        listed_col,
    )
    if mined_rules is None:
        joined = joined.withColumn(mined_col, lit(None).cast("string"))
    else:
        joined = _join_lookup(
            joined,
            xxhash64(url_tokens(url)),
            _match_best_mined_rule(pages, mined_rules),
            mined_col,
        )
    fallback_verdict = when(col(mined_col).isNull(), ALLOW).otherwise(BLOCK)
    output_columns = {
        "host": url_host(url),
        "path": url_path(url),
        "rule": col(listed_col).rule,
        "mined_rule": col(mined_col),
        "verdict": coalesce(col(listed_col).verdict, fallback_verdict),
    }
    return joined.withColumns(output_columns).drop(listed_col, mined_col)


def _join_lookup(
    df: DataFrame, join_key: Column, lookup: DataFrame, value_col: str
) -> DataFrame:
    """Left join a key-value ``lookup`` on ``join_key``, adding ``value_col`` (null if unmatched)."""
    key_col = unique_column_name()
    materialized = materialize(lookup.toDF(key_col, value_col))
    return df.join(materialized, join_key == col(key_col), "left").drop(key_col)


def _materialize_rules(listed_rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    rules = listed_rules.filter(host != "").select(
        host.alias("host"), path.alias("path"), "verdict"
    )
    return materialize(rules.distinct())


def _count_host_labels(host_col: str) -> Column:
    return size(split(host_col, r"\."))


def _url_stem(url: Column, rules: DataFrame) -> Column:
    """Truncate ``host`` and ``path`` to the maximum host depth and path length in ``rules``."""
    max_depth, max_length = rules.agg(
        F.max(_count_host_labels("host")), F.max(length("path"))
    ).first()
    return struct(
        substring_index(url_host(url), ".", -(max_depth or 1)).alias("host"),
        substring(url_path(url), 1, max_length or 0).alias("path"),
    )


def _match_best_listed_rule(stems: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each matched ``stem`` with the ``rule`` and ``verdict`` of its best listed rule.

    A stem is expanded into its domain suffixes and a path prefix for each length listed for that
    domain. These are equi-joined to the rules, so a domain's rules are never collected together,
    however many it has.
    """
    depth = explode(sequence(lit(1), _count_host_labels("stem.host")))
    domains = stems.distinct().withColumn("depth", depth)
    domains = domains.withColumn(
        "host", expr("substring_index(stem.host, '.', -depth)")
    )
    lengths = materialize(
        rules.select("host", length("path").alias("length")).distinct()
    )
    prefixes = domains.join(lengths, "host").withColumn(
        "path", left("stem.path", "length")
    )
    rule = concat("host", "path")
    rank = struct(
        length(rule).alias("length"),
        length("host").alias("host_length"),
        "verdict",
        rule.alias("rule"),
    )
    return prefixes.join(rules, ["host", "path"]).groupBy("stem").agg(F.max(rank))


def _match_best_mined_rule(pages: DataFrame, mined_rules: DataFrame) -> DataFrame:
    """Return the best mined rule for each matched token list in ``pages``, keyed by its hash."""
    matches = _match_rules(
        pages.select(url_tokens(col("url")).alias("tokens")), mined_rules
    )
    return matches.groupBy(xxhash64("tokens")).agg(
        array_join(F.max(_rank()).pattern, " & ")
    )
