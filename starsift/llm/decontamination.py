"""Detect exact and edited benchmark items in training texts using seed-and-extend alignment.

An item's seeds are its rare word n-grams: those unlikely to occur by chance, given the corpus-wide
frequencies of their words. The n-gram's own count is not used, because frequently leaked items
would then go undetected. Where an item has only common words, its rarest n-grams are used instead,
so any seven consecutive words contain a seed, regardless of how many items share them.

Text shared by many items, such as an instruction, is treated as boilerplate if it is short and too
small a fraction of the item to reach ``min_similarity``. Boilerplate alone is not a leak: a passage
matched only by boilerplate seeds must reach ``min_similarity``, and ``sure_score`` does not apply.

The passage around each seed match is aligned with the item. The benchmark is broadcast in blocks
of bounded size and joined map-side, so the texts are never shuffled.
"""

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm import corpus, words
from starsift.llm.alignment import MATCH, align
from starsift.shipping import distribute_package

BENCHMARK_BLOCK_BYTES = 2**24
# A seed can occur in many items, so hits are processed in chunks of about this many item words.
PORTION_WORDS = 2**20

_LEAKS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "item_id": pa.int64(),
        "score": pa.int64(),
        "similarity": pa.float64(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
    }
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for selecting seeds and classifying alignments as leaks."""

    seed_words: int = 3
    max_chance: float = (
        1e-9  # probability of a seed occurring at a given position by chance
    )
    max_items: int = 16  # text shared by more items than this may be boilerplate
    max_form_words: int = (
        25  # longer shared text counts as content, such as a reading passage
    )
    seed_spacing: int = (
        3  # the rarest of this many consecutive n-grams is always a seed
    )
    min_similarity: float = (
        0.5  # score relative to an exact copy; allows a third of words to differ
    )
    min_score: int = (
        6 * MATCH
    )  # fewer than six consecutive words can easily match by chance
    sure_score: int = (
        13 * MATCH
    )  # thirteen consecutive words are a leak regardless of item length


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the best alignment for each document and benchmark item found in it.

    The columns are ``doc_id``, ``item_id``, ``score``, ``similarity``, ``start_word`` and
    ``end_word``; the last two locate the passage in the document's ``tokenize_alphanumeric`` tokens.
    Null and empty texts never match, and long texts are not truncated. Items that are null or too
    short for ``min_score`` never match, benchmark rows are deduplicated, and an item without an id
    is reported with a null ``item_id``. See ``corpus.select_texts`` for input handling. The result
    is empty if either input is empty.
    """
    distribute_package(docs.sparkSession)
    texts = corpus.select_texts(docs)
    items = benchmark.select(
        F.col("item_id").cast("long"), corpus.text_or_empty().alias("text")
    )
    items = corpus.materialize(items.distinct())
    num_blocks = corpus.estimate_num_buckets(
        items, F.octet_length("text") + 16, BENCHMARK_BLOCK_BYTES
    )
    items = items.withColumn("block", corpus.hash_bucket(num_blocks, "item_id", "text"))
    common_ngrams = _find_common_ngrams(items, rules)
    leak_dfs = []
    for block in range(num_blocks):
        in_block = F.col("block") == block
        common_hashes = (
            common_ngrams.where(in_block).toArrow()["hash"].to_numpy().view(np.uint64)
        )
        leak_dfs.append(
            _search_leaks(texts, items.where(in_block).toArrow(), common_hashes, rules)
        )
    return functools.reduce(DataFrame.unionByName, leak_dfs)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return each document's ``contaminated`` flag, ``n_items`` count and most similar item.

    Ties are broken by smallest ``item_id``. Clean documents have similarity 0 and a null item.
    """
    best_match = F.min_by(
        F.struct(*_LEAKS_SCHEMA.names[1:]), F.struct(-F.col("similarity"), "item_id")
    )
    leaks_by_doc = find_leaks(docs, benchmark, rules).groupBy("doc_id")
    leak_summary = leaks_by_doc.agg(
        F.count("*").alias("n_items"), best_match.alias("closest")
    )
    flagged = corpus.select_texts(docs).join(leak_summary, "doc_id", "left")
    is_contaminated = F.col("n_items").isNotNull().alias("contaminated")
    flagged = flagged.select("doc_id", is_contaminated, "n_items", "closest.*")
    return flagged.fillna(0, ["n_items", "score", "similarity"])


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return corpus.exclude_documents(docs, find_leaks(docs, benchmark, rules))


def _find_common_ngrams(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Return the ``block`` and ``hash`` of n-grams in more than ``max_items`` items overall."""

    def extract_distinct_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in words.iter_slices(batches):
            ngrams = _build_ngram_index(
                words.tokenize_alphanumeric(batch["text"]), rules.seed_words
            )
            ngrams = ngrams.drop_duplicates(["item", "hash"])
            blocks = batch["block"].take(ngrams["item"].to_numpy())
            hashes = ngrams["hash"].to_numpy().view(np.int64)
            yield pa.record_batch({"block": blocks, "hash": hashes})

    ngrams = items.mapInArrow(extract_distinct_ngrams, "block int, hash long")
    block_counts = ngrams.groupBy("block", "hash").count()
    totals = block_counts.withColumn(
        "count", F.sum("count").over(Window.partitionBy("hash"))
    )
    return corpus.materialize(
        totals.where(F.col("count") > rules.max_items).drop("count")
    )


def _build_ngram_index(items: words.Words, size: int) -> pd.DataFrame:
    """Return each n-gram's ``hash``, ``item`` and position (``place``), indexed by word offset."""
    hashes = words.hash_ngrams(items.hashes, range(size))
    item_idx = items.owners()
    starts = np.flatnonzero(item_idx[: len(hashes)] == item_idx[size - 1 :])
    columns = {
        "hash": hashes[starts],
        "item": item_idx[starts],
        "place": starts - items.offsets[item_idx[starts]],
    }
    return pd.DataFrame(columns, index=starts)


def _search_leaks(
    texts: DataFrame, items: pa.Table, common_hashes: np.ndarray, rules: LeakRules
) -> DataFrame:
    item_tokens = words.tokenize_alphanumeric(items["text"])
    frequencies = _compute_word_frequencies(texts, item_tokens.hashes)
    seed_index = SeedIndex(
        items["item_id"].to_pylist(), item_tokens, frequencies, common_hashes, rules
    )
    index_bc = texts.sparkSession.sparkContext.broadcast(seed_index)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(index_bc.value.leaks_in, words.iter_slices(batches))

    leaks = corpus.materialize(
        texts.mapInArrow(search_partition, from_arrow_schema(_LEAKS_SCHEMA))
    )
    index_bc.unpersist()
    return leaks


def _compute_word_frequencies(texts: DataFrame, hashes: np.ndarray) -> np.ndarray:
    """Return the relative frequency in ``texts`` of each word in ``hashes``."""
    vocab = pd.Index(words.distinct(hashes))
    vocab_bc = texts.sparkSession.sparkContext.broadcast(vocab)

    # Out-of-vocabulary words get index -1, so they are counted in the last slot.
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocab_bc.value) + 1, np.int64)
        for batch in words.iter_slices(batches):
            np.add.at(
                counts,
                vocab_bc.value.get_indexer(
                    words.tokenize_alphanumeric(batch["text"]).hashes
                ),
                1,
            )
        yield pa.record_batch({"word": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = texts.select("text").mapInArrow(count_words, "word long, n long")
    totals = partial_counts.groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    vocab_bc.unpersist()
    counts = np.zeros(len(vocab) + 1)
    counts[totals["word"].to_numpy()] = totals["n"].to_numpy()
    return counts[vocab.get_indexer(hashes)] / max(counts.sum(), 1)


def _is_boilerplate(
    ngrams: pd.DataFrame,
    items: words.Words,
    common_hashes: np.ndarray,
    rules: LeakRules,
) -> np.ndarray:
    """Return a mask of the common n-grams whose item has few words covered by common n-grams."""
    is_common = ngrams["hash"].isin(common_hashes).to_numpy()
    is_covered = np.zeros(len(items.hashes), bool)
    for i in range(rules.seed_words):
        is_covered[ngrams.index[is_common] + i] = True
    sizes = np.diff(items.offsets)
    num_covered = np.bincount(items.owners()[is_covered], minlength=len(sizes))
    has_low_coverage = (num_covered < rules.min_similarity * sizes) & (
        num_covered <= rules.max_form_words
    )
    return is_common & has_low_coverage[ngrams["item"].to_numpy()]


class SeedIndex:
    """Inverted index from seed n-grams to their positions in a block of benchmark items."""

    def __init__(
        self,
        ids: list,
        items: words.Words,
        shares: np.ndarray,
        common_hashes: np.ndarray,
        rules: LeakRules,
    ):
        self._ids = ids
        self._items = items._replace(openings=None)
        self._rules = rules
        self._sizes = np.diff(items.offsets)
        self._vocabulary = pd.Index(words.distinct(items.hashes))
        ngrams = _build_ngram_index(items, rules.seed_words)
        starts = ngrams.index.to_numpy()
        ngrams["chance"] = np.prod(
            [shares[starts + i] for i in range(rules.seed_words)], axis=0
        )
        ngrams["is_form"] = _is_boilerplate(ngrams, items, common_hashes, rules)
        ngrams = ngrams[ngrams["chance"] > 0]
        windows = ngrams.groupby(
            ["item", "is_form", ngrams["place"] // rules.seed_spacing]
        )
        thresholds = np.maximum(windows["chance"].transform("min"), rules.max_chance)
        seeds = ngrams[ngrams["chance"] <= thresholds].sort_values("hash")

        unique_hashes, counts = np.unique(seeds["hash"].to_numpy(), return_counts=True)
        self._index = pd.Index(unique_hashes)
        self._offsets = words.sizes_to_offsets(counts)
        self._seed_items = seeds["item"].to_numpy()
        self._seed_places = seeds["place"].to_numpy()
        sizes = self._sizes[self._seed_items]
        self._weights = np.diff(words.sizes_to_offsets(sizes)[self._offsets])
        similarity_cutoffs = np.ceil(rules.min_similarity * MATCH * sizes).astype(
            np.int64
        )
        min_scores = np.where(
            seeds["is_form"],
            similarity_cutoffs,
            np.minimum(similarity_cutoffs, rules.sure_score),
        )
        self._seed_needs = np.maximum(min_scores, rules.min_score)

    def leaks_in(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Return the leaks found in a batch of texts."""
        tokens = words.tokenize_alphanumeric(batch["text"])
        best_matches = {}
        for text_idx, item_idx, passage_start, passage_end, min_score in self._passages(
            tokens
        ):
            item_hashes = self._items.hashes[
                self._items.offsets[item_idx] : self._items.offsets[item_idx + 1]
            ]
            size = len(item_hashes)
            best_score = best_matches.get((text_idx, item_idx), {"score": 0})["score"]
            if best_score == MATCH * size:
                continue
            passage = tokens.hashes[
                tokens.offsets[text_idx] : tokens.offsets[text_idx + 1]
            ][passage_start:passage_end]
            score, start, end = align(item_hashes, passage)
            if score > best_score and score >= min_score:
                ids = batch["doc_id"][text_idx].as_py(), self._ids[item_idx]
                values = (
                    *ids,
                    score,
                    score / (MATCH * size),
                    passage_start + start,
                    passage_start + end,
                )
                best_matches[text_idx, item_idx] = dict(
                    zip(_LEAKS_SCHEMA.names, values)
                )
        return pa.RecordBatch.from_pylist(list(best_matches.values()), _LEAKS_SCHEMA)

    def _passages(self, tokens: words.Words) -> Iterator[list[int]]:
        """Yield candidate passages as [text index, item index, start word, end word, minimum score].

        Passages with too few of the item's words to reach the minimum score are pruned.
        """
        # Pack word id and position into one key so binary search can find a word in a passage.
        word_ids = self._vocabulary.get_indexer(tokens.hashes)
        num_tokens = len(tokens.hashes)
        positions = np.flatnonzero(word_ids >= 0)
        sorted_keys = np.sort(word_ids[positions] * num_tokens + positions)
        for bands in self._seeded_bands(tokens):
            text_idx, item_idx, band, min_scores = bands.T
            sizes = self._sizes[item_idx]
            text_offsets = tokens.offsets[text_idx]
            # The item is expected to start within the band; pad both sides to allow for insertions.
            starts = np.maximum((band - 1) * sizes, 0)
            ends = np.minimum(
                (band + 3) * sizes, tokens.offsets[text_idx + 1] - text_offsets
            )

            item_positions = np.repeat(
                self._items.offsets[item_idx], sizes
            ) + words.concat_ranges(sizes)
            keys = (
                self._vocabulary.get_indexer(self._items.hashes[item_positions])
                * num_tokens
            )
            lower_bounds = np.searchsorted(
                sorted_keys, keys + np.repeat(text_offsets + starts, sizes)
            )
            in_passage = (
                np.searchsorted(
                    sorted_keys, keys + np.repeat(text_offsets + ends, sizes)
                )
                > lower_bounds
            )
            match_counts = np.diff(
                words.sizes_to_offsets(in_passage)[words.sizes_to_offsets(sizes)]
            )
            passages = np.column_stack([text_idx, item_idx, starts, ends, min_scores])
            yield from passages[MATCH * match_counts >= min_scores].tolist()

    def _seeded_bands(self, tokens: words.Words) -> Iterator[np.ndarray]:
        """Yield chunks of [text index, item index, band, lowest score threshold of its seeds].

        A band is the item-length window of the text in which a seed hit implies the item starts.
        """
        ngrams = words.hash_ngrams(tokens.hashes, range(self._rules.seed_words))
        seed_ids = self._index.get_indexer(ngrams)
        hits = np.flatnonzero(seed_ids >= 0)
        hit_text_idx = np.searchsorted(tokens.offsets, hits, "right") - 1
        in_bounds = hits + self._rules.seed_words <= tokens.offsets[hit_text_idx + 1]
        hits = hits[in_bounds]
        hit_text_idx = hit_text_idx[in_bounds]

        chunk_ids = np.cumsum(self._weights[seed_ids[hits]]) // PORTION_WORDS
        chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
        for start, end in itertools.pairwise([*chunk_starts, len(hits)]):
            positions = hits[start:end]
            text_idx = hit_text_idx[start:end]
            posting_starts = self._offsets[seed_ids[positions]]
            counts = self._offsets[seed_ids[positions] + 1] - posting_starts
            posting_idx = np.repeat(posting_starts, counts) + words.concat_ranges(
                counts
            )
            positions = np.repeat(positions, counts)
            text_idx = np.repeat(text_idx, counts)
            item_idx = self._seed_items[posting_idx]
            band = (
                positions - tokens.offsets[text_idx] - self._seed_places[posting_idx]
            ) // self._sizes[item_idx]
            bands = np.unique(
                np.column_stack(
                    [text_idx, item_idx, band, self._seed_needs[posting_idx]]
                ),
                axis=0,
            )
            yield bands[np.diff(bands[:, :3], axis=0, prepend=-1).any(axis=1)]
