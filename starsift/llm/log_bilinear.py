"""A log-bilinear language model, trained by noise-contrastive estimation (Mnih and Teh, 2012).

The embeddings of the last few symbols, each times the matrix for its distance, add up to a
predicted embedding. Its product with a class's embedding, plus a bias, is the logarithm of the
factor by which the context raises that class above its share of the corpus. In the same way, its
product with a member's embedding raises that member above its share of the class. This runs inside
tasks.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from starsift.llm.words import sizes_to_offsets

CONTEXT, DIMENSIONS = 4, 16
# The symbol that stands before a text. It is never predicted.
START = 0

STEPS_PER_SHARD = 500
LEARNING_RATE = 0.1
# A row is so many consecutive tokens, which are contrasted with the same few noise samples.
ROW_TOKENS, NOISE_SAMPLES = 32, 16
# Within its class, each token is contrasted with so many noise samples of its own.
NEGATIVE_SAMPLES = 4

_SCORED_AT_ONCE, _PREDICTED_AT_ONCE = 512, 2**16


def build_symbol_stream(texts: Sequence[np.ndarray]) -> np.ndarray:
    """The texts' symbols in one array, each text after a whole context of ``START``."""
    lead = np.full(CONTEXT, START, np.uint16)
    return np.concatenate([part for text in texts for part in (lead, text)])


class ClassMembership(NamedTuple):
    """What classes consist of: each symbol's member, and each member's class and share of it."""

    of_symbol: np.ndarray
    classes: np.ndarray
    shares: np.ndarray


class Network:
    """The parameters, as views of one vector so that shards can be averaged.

    Without ``members``, each class is its own only member.
    """

    def __init__(
        self,
        class_of: np.ndarray,
        priors: np.ndarray,
        vector: np.ndarray | None = None,
        members: ClassMembership | None = None,
    ):
        self.class_of, self.priors = class_of, priors
        self.members = members or ClassMembership(
            class_of, np.arange(len(priors)), np.ones(len(priors))
        )
        self._by_class = np.argsort(self.members.classes, kind="stable")
        self._borders = sizes_to_offsets(np.bincount(self.members.classes))
        self._has_rivals = np.diff(self._borders)[class_of] > 1
        self._has_rivals[START] = False

        rows = len(class_of) + CONTEXT * DIMENSIONS + len(priors)
        self._members_at = rows * DIMENSIONS + len(priors)
        size = self._members_at + len(self._by_class) * (DIMENSIONS + 1)
        self.vector = (
            np.zeros(size, np.float32) if vector is None else vector.astype(np.float32)
        )
        if vector is None:
            # With inputs of zero, a new network predicts the priors.
            _, mixers, outputs, _ = self._parts(self.vector)
            mixers[:], random = np.eye(DIMENSIONS) / 2, np.random.default_rng(0)
            for embeddings in outputs, self._member_parts(self.vector)[0]:
                embeddings[:] = random.normal(0, 0.1, embeddings.shape)

    def trained_on(self, stream: np.ndarray, seed: int) -> "Network":
        """The network after one pass of AdaGrad over a stream, in a seeded random order."""
        network = Network(self.class_of, self.priors, self.vector, self.members)
        random = np.random.default_rng(seed)
        padded = np.concatenate([stream, np.full(ROW_TOKENS, START, stream.dtype)])
        rows = np.lib.stride_tricks.sliding_window_view(padded, CONTEXT + ROW_TOKENS)[
            ::ROW_TOKENS
        ]
        noise = random.choice(
            len(self.priors), (len(rows), NOISE_SAMPLES), p=self.priors
        )
        squares = np.ones_like(self.vector)
        for batch in np.array_split(
            random.permutation(len(rows)), min(STEPS_PER_SHARD, len(rows))
        ):
            rivals = self.rivals_for(rows[batch], random)
            gradient = network.gradient(rows[batch], noise[batch], rivals)
            squares += gradient * gradient
            network.vector -= LEARNING_RATE * gradient / np.sqrt(squares)
        return network

    def rivals_for(self, rows: np.ndarray, random: np.random.Generator) -> np.ndarray:
        """For each token whose class has several members, ``RIVALS`` of them by their shares."""
        tokens = rows[:, CONTEXT:]
        classes = self.class_of.take(tokens[self._has_rivals.take(tokens)])[:, None]
        # The shares of a class add up to 1, so laid end to end they begin at its number.
        ends = np.cumsum(self.members.shares[self._by_class])
        drawn = np.searchsorted(
            ends, classes + random.random((len(classes), NEGATIVE_SAMPLES))
        )
        return self._by_class[
            drawn.clip(self._borders[classes], self._borders[classes + 1] - 1)
        ]

    def gradient(
        self, rows: np.ndarray, noise: np.ndarray, rivals: np.ndarray | None = None
    ) -> np.ndarray:
        """That of the logistic loss in telling each token's class from its row's noise classes.

        With ``rivals``, the loss in telling each token's member from them is added.
        """
        inputs, mixers, outputs, biases = self._parts(self.vector)
        embedded = inputs.take(rows, axis=0)
        predicted = _predict_embeddings(embedded, mixers)
        classes = self.class_of.take(rows[:, CONTEXT:])
        is_token = rows[:, CONTEXT:] != START
        real = outputs.take(classes, axis=0)
        fake = outputs.take(noise, axis=0)

        real_factors = np.einsum("rtd,rtd->rt", predicted, real) + biases[classes]
        fake_factors = predicted @ fake.swapaxes(1, 2) + biases[noise][:, None]
        real_errors = (_nce_posterior(real_factors) - 1) * is_token
        fake_errors = _nce_posterior(fake_factors) * is_token[..., None]
        errors = real_errors[..., None] * real + fake_errors @ fake

        gradient = np.zeros_like(self.vector)
        of_embedded = np.zeros_like(embedded)
        if rivals is not None:
            is_rivalled = self._has_rivals.take(rows[:, CONTEXT:])
            own = self.members.of_symbol.take(rows[:, CONTEXT:][is_rivalled])
            members = np.column_stack([own, rivals])
            errors[is_rivalled] += self._contrast(
                members, predicted[is_rivalled], gradient
            )
        of_inputs, of_mixers, of_outputs, of_biases = self._parts(gradient)
        for place, mixer in enumerate(mixers):
            span = slice(place, place + errors.shape[1])
            of_mixers[place] = np.tensordot(embedded[:, span], errors, ([0, 1], [0, 1]))
            of_embedded[:, span] += np.tensordot(errors, mixer.T, 1)
        _add_at(of_inputs, rows, of_embedded)
        _add_at(of_outputs, classes, real_errors[..., None] * predicted)
        _add_at(of_outputs, noise, fake_errors.swapaxes(1, 2) @ predicted)
        np.add.at(of_biases, classes.ravel(), real_errors.ravel())
        np.add.at(of_biases, noise.ravel(), fake_errors.sum(axis=1).ravel())
        return gradient

    def log_lifts(self, stream: np.ndarray) -> np.ndarray:
        """For each token, ln of its member's normalised probability in context over its prior."""
        inputs, mixers, outputs, biases = self._parts(self.vector)
        lifts = []
        for start in range(CONTEXT, len(stream), _PREDICTED_AT_ONCE):
            symbols = stream[start - CONTEXT : start + _PREDICTED_AT_ONCE]
            predicted = _predict_embeddings(inputs.take(symbols, axis=0), mixers)
            classes = self.class_of.take(symbols[CONTEXT:])
            of_classes = _compute_log_lifts(
                predicted, classes, outputs, biases, self.priors
            )
            lifts.append(
                of_classes + self._lifts_within_classes(predicted, symbols[CONTEXT:])
            )
        return np.concatenate(lifts)[stream[CONTEXT:] != START]

    def _lifts_within_classes(
        self, predicted: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        (outputs, biases), lifts = self._member_parts(self.vector), np.zeros(
            len(tokens)
        )
        rivalled = np.flatnonzero(self._has_rivals.take(tokens))
        classes = self.class_of.take(tokens[rivalled])
        for number in np.flatnonzero(np.bincount(classes)):
            at = rivalled[classes == number]
            own = self._by_class[self._borders[number] : self._borders[number + 1]]
            chosen = np.searchsorted(own, self.members.of_symbol.take(tokens[at]))
            shares = self.members.shares[own]
            lifts[at] = _compute_log_lifts(
                predicted[at], chosen, outputs[own], biases[own], shares
            )
        return lifts

    def _contrast(
        self, members: np.ndarray, predicted: np.ndarray, gradient: np.ndarray
    ) -> np.ndarray:
        """Add the members' gradient and return that of ``predicted``. A row's first is real."""
        outputs, biases = self._member_parts(self.vector)
        embedded = outputs.take(members, axis=0)
        factors = np.einsum("td,tmd->tm", predicted, embedded) + biases[members]
        errors = _nce_posterior(factors, NEGATIVE_SAMPLES)
        errors[:, 0] -= 1
        of_outputs, of_biases = self._member_parts(gradient)
        _add_at(of_outputs, members, errors[..., None] * predicted[:, None])
        np.add.at(of_biases, members.ravel(), errors.ravel())
        return np.einsum("tm,tmd->td", errors, embedded)

    def _parts(self, vector: np.ndarray) -> tuple[np.ndarray, ...]:
        """Input embeddings, a matrix per place in the context, class embeddings and biases."""
        vector = vector[: self._members_at]
        rows = vector[: -len(self.priors)].reshape(-1, DIMENSIONS)
        inputs, mixers, outputs = np.split(
            rows, [len(self.class_of), -len(self.priors)]
        )
        return (
            inputs,
            mixers.reshape(CONTEXT, -1, DIMENSIONS),
            outputs,
            vector[-len(self.priors) :],
        )

    def _member_parts(self, vector: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The members' embeddings and biases."""
        outputs, biases = np.split(vector[self._members_at :], [-len(self._by_class)])
        return outputs.reshape(-1, DIMENSIONS), biases


def _compute_log_lifts(
    predicted: np.ndarray,
    chosen: np.ndarray,
    outputs: np.ndarray,
    biases: np.ndarray,
    priors: np.ndarray,
) -> np.ndarray:
    """For each prediction, ln of the chosen output's softmax probability over its prior."""
    masses = (priors * np.exp(biases)).astype(np.float32)
    lifts = []
    for start in range(0, len(chosen), _SCORED_AT_ONCE):
        span = slice(start, start + _SCORED_AT_ONCE)
        factors = predicted[span] @ outputs.T
        own = factors[np.arange(len(factors)), chosen[span]] + biases[chosen[span]]
        lifts.append(own - np.log(np.exp(factors, out=factors) @ masses))
    return np.concatenate(lifts)


def _predict_embeddings(embedded: np.ndarray, mixers: np.ndarray) -> np.ndarray:
    count = embedded.shape[-2] - CONTEXT
    return sum(
        embedded[..., n : n + count, :] @ mixer for n, mixer in enumerate(mixers)
    )


def _nce_posterior(log_factors: np.ndarray, samples: int = NOISE_SAMPLES) -> np.ndarray:
    return 1 / (1 + samples * np.exp(-log_factors))


def _add_at(table: np.ndarray, numbers: np.ndarray, vectors: np.ndarray) -> None:
    cells = numbers.reshape(-1, 1).astype(np.int64) * DIMENSIONS + np.arange(DIMENSIONS)
    np.add.at(table.reshape(-1), cells.ravel(), vectors.ravel())
