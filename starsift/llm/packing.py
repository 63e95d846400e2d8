"""Hierarchical packing of documents into sequences of several lengths (Yao et al., 2025).

Attention cost is quadratic in sequence length, so short documents are best trained in short
windows. Documents are hash-partitioned into blocks by id, which also mixes their sources, and each
block is packed within a single task:

1. Each document is split into as many full windows of the largest size as possible. The remainder
   is routed to the tier with the smallest window that holds it.
2. Tiers are packed in descending order of window size, longest piece first.
3. Gaps are filled from the same or smaller tiers, preferring one or two pieces that fit exactly.
   A piece is split only when nothing fits.
4. Within a tier, sequences of similar attention cost are grouped into training steps with equal
   token counts, to balance load across devices.
"""

import itertools
from collections.abc import Iterator, Sequence
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starsift.llm.corpus import hash_bucket, estimate_num_buckets, select_texts
from starsift.llm.tokens import encoder_for
from starsift.shipping import distribute_package

BLOCK_BYTES = 2**23
MAX_TOKENIZER_BYTES = 64 * 2**20

_NUMERIC_COLUMNS = (
    "doc_id start length doc_tokens sequence_id offset window step_id".split()
)


class Piece(NamedTuple):
    """A contiguous span of tokens from the document at index ``document``."""

    document: int
    start: int
    length: int


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    windows: Sequence[int] = (1024, 2048, 4096),
    step_tokens: int = 2**15,
) -> DataFrame:
    """Tokenise each text, append ``end_id`` and return one row per piece of a packed sequence.

    Each row has the ``doc_id``, the piece's ``start`` and ``length`` within the document's
    ``doc_tokens`` tokens, its token ``ids`` as little-endian 32-bit integers, and its ``offset`` in
    the sequence ``sequence_id``, along with that sequence's ``window`` and ``step_id``. Sequence and
    step ids are not consecutive. Every sequence fills its window, except that the last one in a
    block may be partial, in which case it is assigned the largest window. The last step of each
    tier in a block may also be partial.

    A null or empty text produces only the end token, and a long text spans multiple sequences.
    Duplicate texts are packed separately, in id order. The result is independent of input
    partitioning. Rows are read with ``corpus.select_texts``; empty input returns no rows.
    """
    if (
        not windows
        or min(windows) < 1
        or any(step_tokens % window for window in windows)
    ):
        raise ValueError("step_tokens must be a multiple of every window")
    if Path(tokenizer_path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"A tokenizer file may have {MAX_TOKENIZER_BYTES} bytes")
    spark = docs.sparkSession
    texts = select_texts(docs)
    distribute_package(spark)
    tokenizer_bc = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def pack_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        ids, offsets = encoder_for(tokenizer_bc.value).encode(table["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        steps = group_steps(pack_tiers(np.diff(offsets).tolist(), windows), step_tokens)
        return _build_piece_table(
            table, ids.astype("<u4", copy=False), offsets.tolist(), steps
        )

    n_blocks = estimate_num_buckets(texts, F.octet_length("text") + 64, BLOCK_BYTES)
    bucketed = texts.withColumn("block", hash_bucket(n_blocks, "doc_id"))
    schema = ", ".join([*(f"`{name}` long" for name in _NUMERIC_COLUMNS), "ids binary"])
    return bucketed.groupBy("block").applyInArrow(pack_block, schema)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and piece ``lengths`` for attention masking."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    all_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids))
    keys = ["step_id", "sequence_id", "window"]
    grouped = pieces.groupBy(keys).agg(ordered)
    return grouped.select(
        *keys, F.col("pieces.length").alias("lengths"), all_ids.alias("ids")
    )


def pack_tiers(
    lengths: Sequence[int], windows: Sequence[int]
) -> dict[int, list[list[Piece]]]:
    """Pack documents with the given token counts into sequences, keyed by window size."""
    windows = sorted(set(windows), reverse=True)
    max_len, pool = windows[0], _PiecePool(windows[0])
    tiers = {window: [] for window in windows}
    for doc_idx, length in enumerate(lengths):
        cutoff = length - length % max_len
        tiers[max_len] += [
            [Piece(doc_idx, start, max_len)] for start in range(0, cutoff, max_len)
        ]
        pool.add(Piece(doc_idx, cutoff, length - cutoff))

    for window, next_window in itertools.pairwise([*windows, 0]):
        while (first_len := pool.longest_within(window)) > next_window:
            sequence = [pool.take(first_len)]
            gap = window - first_len
            while gap and (piece := pool.take_filler(gap)):
                sequence.append(piece)
                gap -= piece.length
            tiers[max_len if gap else window].append(sequence)
    return tiers


def group_steps(
    tiers: dict[int, list[list[Piece]]], step_tokens: int
) -> Iterator[tuple[int, list[list[Piece]]]]:
    """Yield ``(window, sequences)`` per training step, grouping sequences by attention cost."""
    for window, sequences in tiers.items():
        by_cost = sorted(
            sequences, key=lambda pieces: -sum(piece.length**2 for piece in pieces)
        )
        batch_size = step_tokens // window
        for start in range(0, len(by_cost), batch_size):
            yield window, by_cost[start : start + batch_size]


class _PiecePool:
    """Pieces not yet assigned to a sequence, indexed by length."""

    def __init__(self, max_len: int):
        self._pieces: dict[int, list[Piece]] = {}
        self._counts = np.zeros(max_len + 1, np.int32)

    def add(self, piece: Piece) -> None:
        if piece.length:
            self._pieces.setdefault(piece.length, []).append(piece)
            self._counts[piece.length] += 1

    def take(self, length: int) -> Piece:
        self._counts[length] -= 1
        return self._pieces[length].pop()

    def longest_within(self, capacity: int) -> int:
        """Return the length of the longest piece that fits in ``capacity``, or 0 if none does."""
        return _last_true_index(self._counts[: capacity + 1] > 0)

    def take_filler(self, gap: int) -> Piece | None:
        """Pop the best fit for ``gap``, splitting a piece if needed. Return None when empty."""
        fits = self._counts[: gap + 1] > 0
        if length := (
            gap
            if fits[gap]
            else _last_true_index(fits & fits[::-1]) or _last_true_index(fits)
        ):
            return self.take(length)
        if not self._counts.any():
            return None
        doc_idx, start, length = self.take(int(np.flatnonzero(self._counts)[0]))
        self.add(Piece(doc_idx, start + gap, length - gap))
        return Piece(doc_idx, start, gap)


def _last_true_index(mask: np.ndarray) -> int:
    return int(np.flatnonzero(mask).max(initial=0))


def _build_piece_table(
    block: pa.Table, ids: np.ndarray, offsets: list[int], steps
) -> pa.Table:
    doc_ids = block["doc_id"].to_pylist()
    base_id = block["block"][0].as_py() << 32
    rows = []
    token_bytes = []
    sequence_ids = itertools.count(base_id)
    for step_id, (window, sequences) in enumerate(steps, base_id):
        for sequence, sequence_id in zip(sequences, sequence_ids):
            offset = 0
            for doc_idx, start, length in sequence:
                tokens = ids[offsets[doc_idx] : offsets[doc_idx + 1]]
                sequence_fields = sequence_id, offset, window, step_id
                rows.append(
                    (doc_ids[doc_idx], start, length, len(tokens), *sequence_fields)
                )
                token_bytes.append(tokens[start : start + length].tobytes())
                offset += length
    columns = [pa.array(values, pa.int64()) for values in zip(*rows)]
    return pa.table(
        [*columns, pa.array(token_bytes, pa.binary())], [*_NUMERIC_COLUMNS, "ids"]
    )
