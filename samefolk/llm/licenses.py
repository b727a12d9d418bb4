"""Licence detection for every file in a directory tree, using only built-in Spark functions.

Candidate passages are compared with licence templates by the cosine similarity of sparse TF-IDF vectors over word
unigrams and bigrams. A file without its own notice inherits from the licence file in its nearest ancestor directory.
Only files that may contain a notice are shuffled.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from samefolk.functions.sql import double, let, text
from samefolk.functions.text import ascii_lower
from samefolk.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from samefolk.operators.frames import add_columns, union_by_name, summarize
from samefolk.operators.joins import lookup_join
from samefolk.session import checkpoint

UNRECOGNISED = "NOASSERTION"
MIN_SIMILARITY = 0.7

# Limits the size of the template index, which is collected and broadcast.
MAX_TEMPLATE_CHARACTERS = 5_000_000

_LICENSE_FILE = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)*)?(\.(txt|md|rst|lesser|lib))?$"
_WORD_OR_VERSION = r"\p{L}+|\d++(?:\.\d++)*+"
_BETWEEN_WORDS = r"[^\p{L}\d]*+(?:the(?!\p{L})[^\p{L}\d]*+)*+"
_SENTENCE_BREAK = r"(?<=[.!?])[ \t]+(?=\p{Lu})"
_PARAGRAPH_BREAK = r"\n\s*\n"
_COMMENT = r'(?sm)/\*.*?(?:\*/|\z)|<!--.*?(?:-->|\z)|""".*?(?:"""|\z)|(?:^[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?)++'

_FILE = ("doc_id", "path")


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """For each (doc_id, path, text) row, return its keys, ``license``, ``similarity``, ``origin`` and ``license_path``.

    ``templates`` are (licence id, template text) pairs. ``origin`` is 'license_file', 'header' for a notice anywhere
    in any other file, or 'inherited'. If no licence applies, all four columns are null. A licence file that matches no
    template gets 'NOASSERTION', which is also inherited because it overrides licences in parent directories.

    If a file has several notices, or a directory several licence files, a licence grant takes precedence over 'All
    rights reserved'. Ties are broken by highest similarity, then by licence and path in sort order. A file with a null
    path has no directory and inherits nothing. Duplicate rows and rows with a null id are scanned like any other.
    """
    files = files.selectExpr(
        "doc_id", "string(path) AS path", "coalesce(string(text), '') AS text"
    )
    files = add_columns(
        files, is_license_file=f"coalesce(path RLIKE {text(_LICENSE_FILE)}, false)"
    )
    templates_df = _create_templates_df(files.sparkSession, templates)
    max_words = (
        summarize(templates_df, words=f"coalesce(max(size({_words('passage')})), 0)")
        .first()
        .words
    )
    index, default_idf = _build_template_index(
        templates_df, len({license_id for license_id, _ in templates})
    )
    index = checkpoint(index)
    prefilter = _build_prefilter_regex(_select_prefilter_terms(index, min_similarity))
    matches = _matches(
        _extract_passages(files, max_words, prefilter),
        index,
        default_idf,
        min_similarity,
        prefilter,
    )
    finding = _finding_struct(
        f"int(license = {text(RIGHTS_RESERVED)})", "similarity", "license"
    )
    findings = summarize(matches, "struct(doc_id, path) AS file", own=f"min({finding})")

    path_parts = "filter(split(path, '/'), name -> name NOT IN ('', '.'))"
    parent_dir = let(
        "names", path_parts, "slice(names, 1, greatest(size(names) - 1, 0))"
    )
    listing = files.selectExpr(
        *_FILE,
        "is_license_file",
        "struct(doc_id, path) AS file",
        f"{parent_dir} AS directory",
    )
    fallback = _finding_struct("2", "0D", text(UNRECOGNISED))
    listing = add_columns(
        lookup_join(listing, findings, "file"),
        own=f"coalesce(own, IF(is_license_file, {fallback}, NULL))",
    )
    listing = checkpoint(listing.drop("file"))

    resolved = lookup_join(
        listing,
        _resolve_inherited_licenses(listing),
        "directory",
        spread_by="doc_id, path",
    )
    return add_columns(resolved, notice="coalesce(own, inherited)").selectExpr(
        *_FILE,
        "notice.license",
        "abs(notice.negated_similarity) AS similarity",
        "CASE WHEN is_license_file THEN 'license_file' WHEN own IS NOT NULL THEN 'header' "
        "WHEN inherited IS NOT NULL THEN 'inherited' END AS origin",
        "notice.path AS license_path",
    )


def _finding_struct(rank: str, similarity: str, license_id: str) -> str:
    """Build the SQL struct for a licence finding, with fields ordered so that the best finding sorts first."""
    return f"struct({rank} AS rank, -{similarity} AS negated_similarity, {license_id} AS license, path)"


def _select_prefilter_terms(index: DataFrame, min_similarity: float) -> set[str]:
    """Select terms such that a passage must contain at least one to reach ``min_similarity`` with any template.

    Cosine similarity is bounded by the norm of the template's unit vector restricted to the shared terms. Terms are
    selected from each template until its remaining norm falls below the threshold. Any order gives the same matches;
    long, high-weight terms go first to avoid selecting short words that are common in ordinary prose.
    """
    # Similarities are rounded to six decimal places before comparison.
    min_squared_norm = max(min_similarity - 1e-6, 0) ** 2 - 1e-9
    weights = (
        index.selectExpr("term", "inline(postings)")
        .select("template", "term", "weight")
        .collect()
    )
    selected = set()
    remaining_squared_norm = defaultdict(lambda: 1.0)
    for template, term, weight in sorted(
        weights, key=lambda row: (-row.weight * len(row.term) ** 2, row.term)
    ):
        if remaining_squared_norm[template] >= min_squared_norm:
            selected.add(term)
        remaining_squared_norm[template] -= weight**2
    return {
        ngram
        for ngram in selected
        if " " not in ngram or selected.isdisjoint(ngram.split(" "))
    }


def _build_prefilter_regex(terms: set[str]) -> str:
    """Build a regex that matches every text containing one of the terms."""
    numbers = {term for term in terms if term[0].isdecimal()}
    return rf"(?i)(?<![a-z]){_build_alternation_regex(terms - numbers)}|(?=\d){_build_alternation_regex(numbers)}"


def _build_alternation_regex(terms: Iterable[str], prefix_len: int = 0) -> str:
    # Group terms into a prefix trie so that most positions are rejected without trying every term.
    if prefix_len < 3:
        groups = groupby(
            sorted(terms),
            lambda term: term.partition(" ")[0][prefix_len : prefix_len + 1],
        )
        branches = [
            char
            + (
                _build_alternation_regex(group, prefix_len + 1)
                if char
                else _build_suffix_regex(group, prefix_len)
            )
            for char, group in groups
        ]
        return f"(?:{'|'.join(branches) or '(?!)'})"
    return _build_suffix_regex(terms, prefix_len)


def _build_suffix_regex(terms: Iterable[str], prefix_len: int) -> str:
    """Build a regex that matches the remainder of any term after its first ``prefix_len`` characters."""
    patterns = (
        term.replace("licens", "licen[cs]")
        + ("" if term[-1].isdecimal() else "(?![a-z])")
        for term in terms
    )
    return f"(?:{'|'.join(term[prefix_len:] for term in patterns)})".replace(
        " ", _BETWEEN_WORDS
    )


def _has_cue(column: str, prefilter: str) -> str:
    return f"{column} RLIKE {text(prefilter)}"


def _extract_passages(files: DataFrame, max_words: int, prefilter: str) -> DataFrame:
    """Extract passages that match the prefilter as ``pieces`` arrays, every prefix of which is scored later.

    A sentence, line, comment block, paragraph or entire licence file is a single piece.
    """
    lines = f"filter(split(text, '\\n'), line -> {_has_cue('line', prefilter)})"
    sentences = f"flatten(transform({lines}, line -> array(line) || split(line, {text(_SENTENCE_BREAK)})))"
    blocks = f"regexp_extract_all(text, {text(_COMMENT)}, 0) || split(text, {text(_PARAGRAPH_BREAK)})"
    parts = f"array_distinct({sentences} || {blocks} || IF(is_license_file, array(text), array()))"
    candidates = checkpoint(files.filter(_has_cue("text", prefilter)))
    passages = candidates.selectExpr(*_FILE, f"explode({parts}) AS part").filter(
        _has_cue("part", prefilter)
    )
    return union_by_name(
        passages.selectExpr(*_FILE, "array(part) AS pieces"),
        _extract_line_windows(candidates, max_words, prefilter),
    )


def _extract_line_windows(
    files: DataFrame, max_words: int, prefilter: str
) -> DataFrame:
    """Extract sliding windows of lines that match the prefilter.

    A window holds a line and those starting within ``max_words`` words after it, across paragraph breaks. Notices in
    plain text are not always delimited, so they may start and end at any line.
    """
    file_keys = (*_FILE, "content")
    lines = add_columns(files, content="xxhash64(text)")
    lines = lines.selectExpr(
        *file_keys, "posexplode(split(text, '\\n')) AS (place, line)"
    )
    lines = (
        lines.filter(f"line RLIKE {text(_WORD_OR_VERSION)}")
        .repartition(*file_keys)
        .distinct()
    )
    by_file = f"PARTITION BY {', '.join(file_keys)} ORDER BY"
    counts = add_columns(lines, words=f"greatest(size({_words('line')}), 1)")
    offsets = add_columns(
        counts, start=f"sum(words) OVER ({by_file} place) - words"
    ).filter(f"words <= {max_words}")
    lookahead = f"collect_list(line) OVER ({by_file} start RANGE BETWEEN CURRENT ROW AND {max_words} FOLLOWING)"
    windows = add_columns(offsets, pieces=lookahead).filter(
        f"size(pieces) > 1 AND {_has_cue(_join_pieces('pieces'), prefilter)}"
    )
    return windows.select(*file_keys, "pieces").distinct().drop("content")


def _join_pieces(pieces: str) -> str:
    return f"array_join({pieces}, '\\n')"


def _words(passage: str) -> str:
    normalized = f"replace({ascii_lower(passage)}, 'licenc', 'licens')"
    return f"array_remove(regexp_extract_all({normalized}, {text(_WORD_OR_VERSION)}, 0), 'the')"


def _term_frequencies(passages: DataFrame, *keys: str) -> DataFrame:
    """Return one row per distinct unigram or bigram in each ``passage``, with its sublinear term frequency ``tf``."""
    words = _words("passage")
    bigrams = "array_compact(transform(words, (word, place) -> word || ' ' || get(words, place + 1)))"
    terms = passages.selectExpr(
        *keys, f"{let('words', words, f'sort_array(words || {bigrams})')} AS terms"
    )
    # The terms are sorted, so each count is the difference between the end indices of consecutive runs.
    run_ends = "array_compact(transform(terms, (term, place) -> IF(term <=> get(terms, place + 1), NULL, place)))"
    run_length = "place - coalesce(get(ends, run - 1), -1)"
    frequencies = f"transform(ends, (place, run) -> struct(terms[place] AS term, 1 + ln({run_length}) AS tf))"
    return terms.selectExpr(*keys, f"inline({let('ends', run_ends, frequencies)})")


def _create_templates_df(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    if (
        sum(len(template_text) for _, template_text in templates)
        > MAX_TEMPLATE_CHARACTERS
    ):
        raise ValueError(
            f"The templates may have at most {MAX_TEMPLATE_CHARACTERS} characters."
        )
    template_array = F.from_json(F.lit(json.dumps(templates)), "ARRAY<ARRAY<STRING>>")
    exploded = spark.range(1).select(F.posexplode(template_array))
    return exploded.selectExpr(
        "pos AS template", "col[0] AS license", "col[1] AS passage"
    )


def _build_template_index(
    templates_df: DataFrame, num_licenses: int
) -> tuple[DataFrame, str]:
    """Return an inverted index (``term``, ``idf``, L2-normalized ``postings``) and the IDF expression for unseen terms.

    Document frequency is counted over licences, so that having many templates does not down-weight a licence's name.
    """
    terms = _term_frequencies(templates_df, "template", "license").coalesce(1)
    doc_frequency = "size(collect_set(license) OVER (PARTITION BY term))"
    weighted = add_columns(terms, idf=f"ln(1 + {num_licenses} / {doc_frequency})")
    normalized = add_columns(
        weighted,
        weight="tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template))",
    )
    index = summarize(
        normalized,
        "term",
        idf="max(idf)",
        postings="collect_list(struct(template, license, weight))",
    )
    return index, f"ln(1 + {num_licenses})"


def _matches(
    passages: DataFrame,
    index: DataFrame,
    default_idf: str,
    min_similarity: float,
    prefilter: str,
) -> DataFrame:
    """Return the nearest template's ``license`` and ``similarity`` for each passage that reaches ``min_similarity``.

    The same notice often appears in many files, so passages are deduplicated before scoring.
    """
    passage_hash = f"unhex(sha2(size(pieces) || ' ' || {_join_pieces('pieces')}, 256))"
    passages = checkpoint(add_columns(passages, wording=passage_hash))
    prefixes = f"transform(pieces, (piece, place) -> {_join_pieces('slice(pieces, 1, place + 1)')})"
    deduplicated = summarize(passages, "wording", pieces="first(pieces)")
    candidates = deduplicated.selectExpr(
        "wording", f"posexplode({prefixes}) AS (ending, passage)"
    )
    terms = _term_frequencies(
        candidates.filter(_has_cue("passage", prefilter)), "wording", "ending"
    )
    weighted = add_columns(
        terms.join(F.broadcast(index), "term", "left"),
        own_weight=f"tf * coalesce(idf, {default_idf})",
    )
    # Add the passage to the postings as a template with a null licence, so its dot product gives its squared norm.
    self_posting = (
        "struct(-1 AS template, string(NULL) AS license, own_weight AS weight)"
    )
    postings = f"inline(array_append(coalesce(postings, array()), {self_posting}))"
    weight_pairs = weighted.selectExpr("wording", "ending", "own_weight", postings)
    dots = summarize(
        weight_pairs,
        "wording",
        "ending",
        "template",
        "license",
        dot="round(sum(own_weight * weight), 9)",
    )
    nearest = summarize(
        dots,
        "wording",
        "ending",
        license="min_by(license, struct(-dot, license)) FILTER (WHERE template >= 0)",
        similarity="round(max(dot) FILTER (WHERE template >= 0) / sqrt(max(dot) FILTER (WHERE template < 0)), 6)",
    )
    matches = nearest.filter(f"similarity >= {double(min_similarity)}")
    best_matches = summarize(
        matches, "wording", "license", similarity="max(similarity)"
    )
    return lookup_join(
        passages.drop("pieces"),
        best_matches,
        "wording",
        how="inner",
        spread_by="doc_id, path",
    )


def _resolve_inherited_licenses(listing: DataFrame) -> DataFrame:
    """Return the nearest licence file's finding for each ``directory`` that has one in it or in an ancestor."""
    licensed_dirs = summarize(
        listing.filter("is_license_file"), "directory AS ancestor", notice="min(own)"
    )
    directories = listing.select("directory").filter("directory IS NOT NULL").distinct()
    ancestors = (
        "transform(sequence(0, size(directory)), depth -> slice(directory, 1, depth))"
    )
    dir_ancestors = directories.selectExpr(
        "directory", f"posexplode({ancestors}) AS (depth, ancestor)"
    )
    licensed_ancestors = lookup_join(
        dir_ancestors, licensed_dirs, "ancestor", how="inner", spread_by="directory"
    )
    return summarize(licensed_ancestors, "directory", inherited="max_by(notice, depth)")
