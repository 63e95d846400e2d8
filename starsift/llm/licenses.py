"""Licence detection using the Dice coefficient of word bigrams between text spans and templates.

A licence may cover a whole document or any part of it, so every span of consecutive sentences is a
candidate. A line break also ends a sentence. Exact bounds prune nearly all comparisons:

* A text missing too many of a template's words can't reach the threshold. Documents that contain
  none of the prefilter words are skipped before tokenisation.
* Sets of ``a`` and ``b`` bigrams have a coefficient of at most ``2 min(a, b) / (a + b)``. This sets
  a minimum number of bigrams a document must share with a template, and a maximum span size.
* A span's score can't be improved by a first sentence with no template bigrams, or by a last
  sentence that adds no new ones.

Matching uses only column expressions and broadcast joins, and no text is shuffled.
"""

import itertools
import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.llm.corpus import select_texts
from starsift.llm.license_templates import TEMPLATES, Template
from starsift.operators.columns import compute_once

# Limit the total size of the templates because they are broadcast.
MAX_TEMPLATE_CHARACTERS = 8 * 2**20

WORD = r"[\p{L}\p{N}]+"
# The holder and year vary between copies, so the statement is stripped to the end of its sentence.
COPYRIGHT_STATEMENT = r"copyright *(\(c\)|©|[0-9])[^\n.]*"
SENTENCE_BREAK = r"[.!?]\s|\n"


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_percent: int = 80
) -> DataFrame:
    """Detect licences, returning ``doc_id``, ``license``, ``dice`` and ``licenses`` per document.

    A span is assigned the licence of its most similar template if their Dice coefficient is at
    least ``min_percent`` percent. ``licenses`` is the sorted list of licences across all spans;
    ``license`` and ``dice`` describe the best match. Ties go to the longer template, then to the
    name that sorts first. Spans mostly covered by better matches are discarded, so that a fragment
    of one licence isn't reported as a related licence.

    Matching ignores case, punctuation, copyright statements and the licence/license spelling.
    Documents with no match, including null and empty texts, get an empty list, a null ``license``
    and a ``dice`` of 0. Rows are read with ``corpus.select_texts`` and texts are never truncated.
    Empty input returns no rows.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates may have {MAX_TEMPLATE_CHARACTERS} characters in all"
        )
    texts = select_texts(docs)
    template_df = _build_template_table(docs.sparkSession, templates)

    template_rows = template_df.select("words", "known").collect()
    keywords = _select_prefilter_words(
        (row.words for row in template_rows), min_percent
    )
    prefiltered = _with_sentences(
        texts.filter(
            _normalize_text(F.col("text")).rlike(_build_prefilter_pattern(keywords))
        )
    )
    all_bigrams = sorted({bigram for row in template_rows for bigram in row.known})
    shared = F.array_intersect(
        "bigrams", F.from_json(F.lit(json.dumps(all_bigrams)), "array<long>")
    )

    size = F.size("known")
    n_shared = F.size(F.array_intersect("known", "held"))
    min_bigrams = (
        F.ceil(size * min_percent / (200 - min_percent)).cast("int").alias("smallest")
    )
    max_bigrams = (
        F.floor(size * (200 - min_percent) / min_percent).cast("int").alias("largest")
    )
    bounds = F.broadcast(
        template_df.select("license", "known", min_bigrams, max_bigrams)
    )
    candidates = compute_once(prefiltered, {"held": shared}).join(
        bounds, n_shared >= F.col("smallest")
    )
    matches = candidates.withColumn("n_held", n_shared).select(
        "doc_id", F.explode(_find_matches(min_percent)).alias("match")
    )
    doc_licenses = (
        _suppress_overlapping_matches(matches)
        .groupBy("doc_id")
        .agg(
            F.min("match").alias("best"),
            F.collect_set("match.license").alias("licenses"),
        )
    )
    return texts.join(doc_licenses, "doc_id", "left").select(
        "doc_id",
        "best.license",
        F.coalesce(-F.col("best.cost"), F.lit(0.0)).alias("dice"),
        F.coalesce(F.array_sort("licenses"), F.array()).alias("licenses"),
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    entries = [{"template": i, **entry._asdict()} for i, entry in enumerate(templates)]
    schema = "array<struct<template int, license string, text string>>"
    df = spark.range(1).select(
        F.inline(F.from_json(F.lit(json.dumps(entries)), schema))
    )
    df = compute_once(df, {"words": _tokenize(F.col("text"))})
    df = compute_once(df, {"known": F.array_distinct(_bigrams(F.col("words")))})
    return df.filter(F.size("known") > 0).drop("text")


def _with_sentences(texts: DataFrame) -> DataFrame:
    """Return each text's ordered ``bigrams``, sentence ``ends`` and per-word ``sentence`` number.

    Word positions and sentence numbers are 1-based. A bigram has the position of its first word.
    """
    sentences = F.transform(F.split("text", SENTENCE_BREAK), _tokenize)
    df = compute_once(
        texts, {"cut": F.filter(sentences, lambda s: F.size(s) > 0)}
    ).drop("text")
    sentence_ids = F.transform("cut", lambda s, i: F.array_repeat(i + 1, F.size(s)))
    df = compute_once(
        df, {"words": F.flatten("cut"), "sentence": F.flatten(sentence_ids)}
    )

    def position_if_last(sentence_id: Column, i: Column) -> Column:
        return F.when(~sentence_id.eqNullSafe(F.get("sentence", i + 1)), i + 1)

    ends = F.filter(
        F.transform("sentence", position_if_last), lambda end: end.isNotNull()
    )
    df = compute_once(df, {"bigrams": _bigrams(F.col("words")), "ends": ends})
    return df.select("doc_id", "bigrams", "sentence", "ends")


def _find_matches(min_percent: int) -> Column:
    """Return the sentence spans that meet the similarity threshold for the row's template."""

    def match_from_sentence(end: Column, i: Column) -> Column:
        first = F.coalesce(F.get("ends", i - 1), F.lit(0)) + 1
        has_overlap = F.arrays_overlap(
            F.slice("bigrams", first, end - first + 1), "known"
        )
        spans = F.transform(
            _candidate_end_positions(first),
            lambda last: _score_span(first, last, min_percent),
        )
        return F.when(has_overlap, F.filter(spans, lambda s: s.isNotNull())).otherwise(
            F.array()
        )

    return F.flatten(F.transform("ends", match_from_sentence))


def _candidate_end_positions(first: Column) -> Column:
    """Return the ends of sentences that add template bigrams, once the minimum overlap is met."""

    def extend_lookahead(lookahead: Column) -> Column:
        # Duplicate bigrams don't grow the set, so a span of repetitive text can be any length.
        at_max_size = F.size(F.array_distinct(lookahead)) >= F.col("largest")
        has_all_shared = F.size(F.array_intersect(lookahead, "known")) == F.col(
            "n_held"
        )
        remaining = F.slice("bigrams", first, F.size("bigrams"))
        return F.when(at_max_size | has_all_shared, lookahead).otherwise(remaining)

    def get_sentence_end(position: Column) -> Column:
        return F.get("ends", F.get("sentence", first + position.cast("int") - 1) - 1)

    def find_ends(lookahead: Column) -> Column:
        shared = F.array_intersect(lookahead, "known")
        positions = F.sort_array(
            F.transform(shared, lambda x: F.array_position(lookahead, x))
        )
        eligible_positions = F.slice(positions, F.col("smallest"), F.size("known"))
        return F.array_distinct(F.transform(eligible_positions, get_sentence_end))

    return _bind_once(
        _bind_once(F.slice("bigrams", first, 2 * F.col("largest")), extend_lookahead),
        find_ends,
    )


def _score_span(first: Column, last: Column, min_percent: int) -> Column:
    """Return a match struct for words ``first`` to ``last``, or null. Better matches sort first."""

    def build_match(bigrams: Column) -> Column:
        size = F.size("known")
        n_shared = F.size(F.array_intersect(bigrams, "known"))
        n_total = F.size(bigrams) + size
        sort_key = (
            (-2 * n_shared / n_total).alias("cost"),
            (-size).alias("brevity"),
            "license",
        )
        span = (
            (last - first + 1).alias("length"),
            first.alias("first"),
            last.alias("last"),
        )
        return F.when(
            200 * n_shared >= min_percent * n_total, F.struct(*sort_key, *span)
        )

    return _bind_once(
        F.array_distinct(F.slice("bigrams", first, last - first)), build_match
    )


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Select matches best first, dropping any more than half covered by those already selected."""
    window = Window.partitionBy("doc_id").orderBy("match.first")
    max_prev_end = F.max("match.last").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    flagged = matches.withColumn("is_apart", F.col("match.first") > max_prev_end)
    with_group = flagged.withColumn("group", F.count_if("is_apart").over(window))
    groups = with_group.groupBy("doc_id", "group").agg(
        F.collect_list("match").alias("rivals")
    )

    def append_unless_covered(selected: Column, match: Column) -> Column:
        def add_overlap(acc: Column, other: Column) -> Column:
            first = F.greatest(match["first"], other["first"])
            return acc + F.greatest(
                F.least(match["last"], other["last"]) - first + 1, F.lit(0)
            )

        is_covered = 2 * F.aggregate(selected, F.lit(0), add_overlap) > match["length"]
        return F.when(is_covered, selected).otherwise(
            F.concat(selected, F.array(match))
        )

    best = F.aggregate(
        F.sort_array("rivals"), F.slice("rivals", 1, 0), append_unless_covered
    )
    return groups.select("doc_id", F.explode(best).alias("match"))


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _bigrams(words: Column) -> Column:
    count = F.greatest(F.size(words) - 1, F.lit(0))
    left_words = F.slice(words, 1, count)
    right_words = F.slice(words, 2, count)
    return F.zip_with(
        left_words, right_words, lambda left, right: F.xxhash64(left, right)
    )


def _normalize_text(text: Column) -> Column:
    return F.concat(
        F.lit(" "), F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    )


def _tokenize(text: Column) -> Column:
    normalized = F.regexp_replace(
        _normalize_text(text), rf"\b{COPYRIGHT_STATEMENT}", " "
    )
    return F.regexp_extract_all(normalized, F.lit(WORD), 0)


def _select_prefilter_words(
    templates: Iterable[list[str]], min_percent: int
) -> list[str]:
    """Select keywords such that every match must contain at least one.

    Each template's words are taken longest first, until its remaining bigrams are too few to match.
    """
    keywords = set()
    for words in templates:
        bigrams = set(zip(words, words[1:]))
        size = len(bigrams)
        for word in sorted(set(words), key=lambda word: (-len(word), word)):
            if 200 * len(bigrams) < min_percent * (len(bigrams) + size):
                break
            keywords.add(word)
            bigrams = {bigram for bigram in bigrams if word not in bigram}
    return sorted(keywords)


def _build_prefilter_pattern(words: Sequence[str]) -> str:
    """Build a regex that matches any of ``words``, which must be sorted. Allows false positives.

    Alternatives are grouped by first character so that only the relevant group is tried.
    """
    by_initial = itertools.groupby(words, lambda word: word[0])
    branches = [
        f"{char}(?:{'|'.join(word[1:] for word in group)})"
        for char, group in by_initial
    ]
    return f"[^a-z](?:{'|'.join(branches)})(?![a-z])"
