"""Per-task computation for the topic model: variational EM on one block of documents.

The updates follow Blei, Ng and Jordan, "Latent Dirichlet Allocation" (JMLR 2003). Arrays of term
counts, term weights and topic proportions have one row per topic.
"""

from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

N_TOPICS = 5
# Dirichlet prior on a document's topic proportions. It is low because a review covers few topics.
DOC_TOPIC_PRIOR = 0.1
# Dirichlet prior on a topic's term distribution.
TOPIC_TERM_PRIOR = 0.1

# A model has converged once a step reassigns less than this fraction of tokens to another topic.
TOLERANCE = 1e-3
MAX_STEPS = 1_000
START_ATTEMPTS, START_STEPS = 4, 40


class Block(NamedTuple):
    """Documents stored as parallel arrays with one element per token, grouped by document."""

    ids: np.ndarray
    starts: np.ndarray
    document: np.ndarray
    term: np.ndarray

    @classmethod
    def of(cls, reviews: pa.Table, vocabulary: pa.ChunkedArray) -> "Block":
        """Build a block, dropping out-of-vocabulary terms and any reviews left empty."""
        reviews = reviews.sort_by("id_resena_sk")
        texts = reviews["comentario_procesado"].cast(pa.large_string()).combine_chunks()
        tokens = pc.split_pattern(texts, " ")
        term_ids = pc.index_in(pc.list_flatten(tokens), vocabulary.combine_chunks())
        row_indices = (
            pc.list_parent_indices(tokens).filter(term_ids.is_valid()).to_numpy()
        )
        valid_rows, offsets, doc_indices = np.unique(
            row_indices, return_index=True, return_inverse=True
        )
        ids = reviews["id_resena_sk"].to_numpy()[valid_rows]
        return cls(ids, offsets, doc_indices, term_ids.drop_null().to_numpy())

    @classmethod
    def decode(cls, buffers: list[bytes]) -> "Block":
        """Deserialize a block from the output of ``encode``."""
        ids, doc_lengths, term_ids = map(
            np.frombuffer, buffers, (np.int64, np.int32, np.int32)
        )
        doc_indices = np.repeat(np.arange(len(ids)), doc_lengths)
        return cls(
            ids,
            np.cumsum(doc_lengths) - doc_lengths,
            doc_indices,
            term_ids.astype(np.int64),
        )

    def encode(self) -> list[bytes]:
        """Serialize the block into compact byte buffers."""
        doc_lengths = np.diff(self.starts, append=len(self.term)).astype(np.int32)
        return [
            self.ids.tobytes(),
            doc_lengths.tobytes(),
            self.term.astype(np.int32).tobytes(),
        ]

    def starting_uses(self, seed: int) -> np.ndarray:
        """Initialize topic-term counts from the best of several seeded soft document clusterings."""
        rng = np.random.default_rng(seed)
        attempts = []
        for _ in range(START_ATTEMPTS):
            membership = rng.dirichlet(np.ones(N_TOPICS), len(self.ids)).T
            for step in range(START_STEPS):
                counts = self._uses(membership.take(self.document, axis=1))
                log_likelihood = self._fit(
                    compute_term_weights(counts, compute_topic_sizes(counts))
                )
                # Anneal the memberships to avoid locking in the random initialization.
                membership = _softmax(log_likelihood * min(1, 0.3 + step / START_STEPS))
            attempts.append((log_likelihood.max(axis=0).sum(), counts))
        return max(attempts, key=lambda attempt: attempt[0])[1]

    def settled_uses(
        self,
        local_counts: np.ndarray,
        global_counts: np.ndarray,
        topic_sizes: np.ndarray,
    ) -> np.ndarray:
        """Run EM and return this block's topic-term counts, holding other blocks' counts fixed."""
        gamma = self._first_shares(compute_term_weights(global_counts, topic_sizes))
        for _ in range(MAX_STEPS):
            gamma, phi = self._step(
                gamma, compute_term_weights(global_counts, topic_sizes)
            )
            delta = self._uses(phi) - local_counts
            local_counts = local_counts + delta
            global_counts = global_counts + delta
            topic_sizes = topic_sizes + delta.sum(axis=1, keepdims=True)
            if np.abs(delta).sum() < 2 * TOLERANCE * len(self.term):
                break
        return local_counts

    def shares(self, weights: np.ndarray) -> np.ndarray:
        """Infer each document's topic proportions given the term weights."""
        gamma = self._first_shares(weights)
        for _ in range(MAX_STEPS):
            prev_gamma, (gamma, _) = gamma, self._step(gamma, weights)
            if np.abs(gamma - prev_gamma).sum() < 2 * TOLERANCE * len(self.term):
                break
        return gamma / gamma.sum(axis=0)

    def _first_shares(self, weights: np.ndarray) -> np.ndarray:
        """Initialize gamma, the document-topic parameters, from single-topic likelihoods."""
        doc_lengths = np.diff(self.starts, append=len(self.term))
        return DOC_TOPIC_PRIOR + doc_lengths * _softmax(self._fit(weights))

    def _step(
        self, gamma: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        phi = _exp_digamma(gamma).take(self.document, axis=1)
        phi *= weights.take(self.term, axis=1)
        phi /= phi.sum(axis=0)
        return DOC_TOPIC_PRIOR + np.add.reduceat(phi, self.starts, axis=1), phi

    def _fit(self, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.log(weights).take(self.term, axis=1), self.starts, axis=1
        )

    def _uses(self, phi: np.ndarray) -> np.ndarray:
        return np.stack([np.bincount(self.term, topic_probs) for topic_probs in phi])


def compute_term_weights(counts: np.ndarray, topic_sizes: np.ndarray) -> np.ndarray:
    """Return the posterior mean probability of each term in each topic."""
    return (counts + TOPIC_TERM_PRIOR) / topic_sizes


def compute_topic_sizes(counts: np.ndarray) -> np.ndarray:
    """Return each topic's total term count, including the prior."""
    return (counts + TOPIC_TERM_PRIOR).sum(axis=1, keepdims=True)


def align_topics(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Reorder the topics to best match those of ``reference``."""
    similarity = np.sqrt(np.maximum(counts, 0)) @ np.sqrt(np.maximum(reference, 0)).T
    return counts[
        max(
            map(list, permutations(range(N_TOPICS))),
            key=lambda p: similarity[p].trace(),
        )
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)


def _exp_digamma(x: np.ndarray) -> np.ndarray:
    """Approximate exp(digamma(x)) to three digits: two recurrence steps, then asymptotic series."""
    shifted = x + 1.5
    return (shifted + 1 / (24 * shifted)) * np.exp(-1 / x - 1 / (x + 1))
