"""Detect each file's license from its text or the nearest license file in a parent directory.

Passages are matched to templates by the cosine similarity of sparse TF-IDF vectors, with term
weights of ``(1 + ln tf) * idf``. The IDF is fitted on the template licenses, so a file's score does
not depend on other files, and out-of-vocabulary terms get the maximum IDF. The implementation uses
only native Spark expressions and joins.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    flatten,
    inline,
    inline_outer,
    lit,
    log,
    lower,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from gaugeline.llm.license_templates import TEMPLATES
from gaugeline.sources.literals import create_literal_df
from gaugeline.sources.scratch import materialize

# English stop words, which do not help identify a license.
_STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to with".split()
)

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_.](md|txt|rst|lesser|mit|apache|bsd))?$"
)
_TERM_PATTERN = r"\p{L}++|\d++(?:\.\d++)?"
# Matches a block of consecutive comment lines, or any other single line.
_HEADER_OR_LINE_PATTERN = r"(?md)(?:^[ \t]*+[#/*;%-].*+\n?)++|^.++"
_BLANK_LINE_PATTERN = r"\n[ \t\r]*+\n"

# Upper bound on (1 + ln tf)^2 / tf, the squared TF weight per occurrence of a term.
_MAX_WEIGHT_PER_OCCURRENCE = 4 / math.e


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.65,
    min_terms: int = 2,
) -> DataFrame:
    """Detect the declared or inherited license of each file.

    Returns one row per input row: ``doc_id``, ``path``, ``license``, ``cosine``, ``declared_in``.

    A license can be declared in any comment block, line or paragraph of the full ``text``, or in
    consecutive license-like lines, ignoring blank lines. In a license file, such as ``LICENSE`` or
    ``COPYING.txt``, the candidate passages are each paragraph and the full text. Each passage is
    matched to its most similar template, and the match with the highest dot product is selected.
    A file that declares no license inherits one from a license file in its own directory or the
    nearest ancestor. ``declared_in`` is the path of the declaring file. Ties are broken by license
    name, then path, both descending.

    If no license is found, the three result columns are null. A file with null or empty text can
    only inherit a license, and one with a null path cannot inherit. Rows with the same ID and path
    are treated as one file and get the same result. Empty input gives an empty result, and other
    columns are ignored.

    Args:
        files: DataFrame with ``doc_id``, ``text`` and a slash-separated ``path``.
        templates: (license, template text) pairs. These are broadcast.
        min_cosine: Minimum cosine similarity for a match.
        min_terms: Minimum number of terms shared with the template. The default prevents a single
            word from counting as a notice.
    """
    file_key = struct("doc_id", col("path").cast("string").alias("path")).alias("file")
    declared = materialize(
        _find_declared_licenses(
            files.select(file_key, "text"), templates, min_cosine, min_terms
        )
    )
    file_dirs = files.select(file_key, _directory(col("path")).alias("directory"))
    inherited = materialize(
        _resolve_inherited_licenses(file_dirs.select("directory").distinct(), declared)
    )
    joined = file_dirs.join(declared, "file", "left").join(
        inherited, "directory", "left"
    )
    return joined.select("file", coalesce("own", "inherited").alias("found")).select(
        "file.*", "found.license", "found.cosine", "found.declared_in"
    )


def _extract_terms(text: Column) -> Column:
    words = regexp_extract_all(lower(text), lit(_TERM_PATTERN), 0)
    return F.filter(words, lambda word: ~word.isin(_STOP_WORDS))


def _term_weights(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` for each text and ``term``."""
    occurrences = texts.select(*keys, explode("terms").alias("term"))
    return occurrences.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _build_template_index(
    files: DataFrame, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index of ``term``, ``idf`` and ``postings`` (L2-normalized weights)."""
    template_rows = [
        (template_id, *template) for template_id, template in enumerate(templates)
    ]
    texts = create_literal_df(
        files.sparkSession, template_rows, "template int, license string, text string"
    )
    weights = _term_weights(
        texts.withColumn("terms", _extract_terms(col("text"))), "template", "license"
    )
    n_licenses = size(collect_set("license").over(Window.partitionBy("term")))
    weights = weights.withColumn("idf", _max_idf(templates) - log(n_licenses))
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    posting = struct("template", "license", (weight / norm).alias("weight")).alias(
        "posting"
    )
    postings = weights.select("term", "idf", posting).groupBy("term", "idf")
    return materialize(postings.agg(collect_list("posting").alias("postings")))


def _max_idf(templates: Sequence[tuple[str, str]]) -> float:
    return 1 + math.log(len({name for name, _ in templates}))


def _passages(files: DataFrame, vocabulary: list[str], min_cosine: float) -> DataFrame:
    """Return ``file`` and ``terms`` for each candidate passage that could reach ``min_cosine``."""
    text = col("text")
    is_license_file = col("file.path").rlike(_LICENSE_FILE_PATTERN)
    paragraphs = split(text, _BLANK_LINE_PATTERN)
    paragraphs = when(is_license_file, array_append(paragraphs, text)).otherwise(
        paragraphs
    )
    regular_file_text = when(is_license_file, "").otherwise(text)
    lines = transform(
        regexp_extract_all(regular_file_text, lit(_HEADER_OR_LINE_PATTERN), 0),
        _extract_terms,
    )
    lines = F.filter(lines, lambda terms: size(terms) > 0)

    def build_passage(terms: Column, line_number: Column) -> Column:
        return struct(terms.alias("terms"), line_number.cast("int").alias("line"))

    paragraph_passages = transform(
        paragraphs, lambda part: build_passage(_extract_terms(part), lit(None))
    )
    all_passages = concat(transform(lines, build_passage), paragraph_passages)
    versions = files.withColumn("version", xxhash64(text))
    passages = versions.select("file", "version", inline_outer(all_passages))
    candidates = materialize(_filter_candidates(passages, vocabulary, min_cosine))

    # Gaps and islands: line number minus rank is constant across consecutive lines.
    rank = row_number().over(Window.partitionBy("file", "version").orderBy("line"))
    runs = (
        candidates.filter(col("line").isNotNull())
        .distinct()
        .withColumn("run", col("line") - rank)
    )
    sorted_lines = sort_array(collect_list(struct("line", "terms"))).terms.alias(
        "lines"
    )
    runs = (
        runs.groupBy("file", "version", "run")
        .agg(sorted_lines)
        .filter(size("lines") > 1)
    )
    return candidates.select("file", "terms").union(
        runs.select("file", flatten("lines"))
    )


def _filter_candidates(
    passages: DataFrame, vocabulary: list[str], min_cosine: float
) -> DataFrame:
    """Keep the passages whose ``terms`` could reach ``min_cosine``.

    Cosine similarity is at most the square root of the fraction of a vector's squared norm that
    comes from template terms. Bounding this fraction per row causes no false negatives and filters
    out unrelated text before any shuffle.
    """
    oov_terms = F.filter("terms", lambda term: ~term.isin(vocabulary))
    max_vocab_weight = _MAX_WEIGHT_PER_OCCURRENCE * (size("terms") - size("unknown"))
    total_weight = max_vocab_weight + size(array_distinct("unknown"))
    is_candidate = (max_vocab_weight > 0) & (
        max_vocab_weight >= min_cosine**2 * total_weight
    )
    # Using explode() evaluates the array once, however often the filter references it.
    return (
        passages.withColumn("unknown", explode(array(oov_terms)))
        .filter(is_candidate)
        .drop("unknown")
    )


def _find_declared_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_cosine: float,
    min_terms: int,
) -> DataFrame:
    """Return each ``file`` that declares a license, with its best match in ``own``."""
    index = _build_template_index(files, templates)
    vocabulary = [row.term for row in index.select("term").collect()]
    passages = _passages(files, vocabulary, min_cosine)
    passages = materialize(passages.withColumn("wording", xxhash64("terms")))

    # Most notices are identical, so deduplicate passages before scoring.
    weights = _term_weights(passages.select("wording", "terms").distinct(), "wording")
    weight = col("tf") * coalesce("idf", lit(_max_idf(templates)))
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("wording")))
    vectors = weights.join(broadcast(index), "term", "left").withColumn("norm", norm)
    weight_pairs = vectors.select(
        "wording", "norm", weight.alias("own_weight"), inline("postings")
    )
    dot_products = weight_pairs.groupBy("wording", "template", "license").agg(
        F.sum(col("own_weight") * col("weight")).alias("dot"),
        F.max("norm").alias("norm"),
        count("*").alias("n_terms"),
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    cosine = F.round(col("dot") / col("norm"), 9)
    match_score = F.round("dot", 9)
    match = struct(cosine.alias("cosine"), "license", match_score.alias("evidence"))
    valid_matches = dot_products.filter(
        (cosine >= min_cosine) & (col("n_terms") >= min_terms)
    )
    best_matches = valid_matches.groupBy("wording").agg(F.max(match).alias("match"))

    matched = passages.drop("terms").join(materialize(best_matches), "wording")
    declared_in = col("file.path").alias("declared_in")
    declaration = struct("match.evidence", "match.license", "match.cosine", declared_in)
    return matched.groupBy("file").agg(F.max(declaration).alias("own"))


def _directory(path: Column) -> Column:
    """Return the parent directory with its trailing slash, or an empty string at the root."""
    return regexp_extract(path, r"(?s)^.*/", 0)


def _resolve_inherited_licenses(
    directories: DataFrame, declared: DataFrame
) -> DataFrame:
    """Resolve each ``directory``'s ``inherited`` license from its nearest licensed ancestor."""
    path = col("file.path")
    licensed_dirs = declared.filter(path.rlike(_LICENSE_FILE_PATTERN)).groupBy(
        _directory(path).alias("ancestor")
    )
    licensed_dirs = materialize(licensed_dirs.agg(F.max("own").alias("own")))
    depths = sequence(lit(0), regexp_count("directory", lit("/")))
    ancestor = expr("if(depth = 0, '', substring_index(directory, '/', depth) || '/')")
    ancestors = directories.withColumn("depth", explode(depths)).withColumn(
        "ancestor", ancestor
    )
    nearest_license = max_by("own", "depth").alias("inherited")
    return (
        ancestors.join(licensed_dirs, "ancestor")
        .groupBy("directory")
        .agg(nearest_license)
    )
