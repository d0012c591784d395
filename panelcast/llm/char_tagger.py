"""A character-level BiLSTM-CRF tagger (Huang, Xu and Yu, 2015), implemented in NumPy.

Tags follow the BIO scheme: tag 0 is O, and entity type ``k`` has B tag ``2k + 1`` and I tag ``2k + 2``. Windows are
processed in batches, with the time step on the first array axis and the window on the last.

The activation is softsign (Glorot and Bengio, 2010), because in NumPy tanh would cost as much as everything else.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from panelcast.llm.batches import lengths_to_offsets, concat_ranges

PADDING = 0
# Non-ASCII characters are bucketed by Unicode category, falling back to the major category (its first letter).
CATEGORIES = ("Ll", "Lu", "L", "M", "N", "P", "S", "Z", "C")
NUM_SYMBOLS = 128 + len(CATEGORIES)

# A multiple of 16 keeps the rows of every array memory-aligned.
WINDOWS_PER_BATCH = 368
# The input at which softsign outputs 0.5, chosen to roughly match tanh.
SOFTSIGN_SCALE = 0.5
# Clipping transition scores lets emission scores alone determine most tags, which makes decoding cheap.
TRANSITION_LIMIT = 1.5


def _char_to_symbol(char: str) -> int:
    if char.isdecimal():
        return ord("0")
    if "\0" < char < "\x80":
        return ord(char)
    category = unicodedata.category(char)
    return 128 + CATEGORIES.index(category if category in CATEGORIES else category[0])


_SYMBOL_LOOKUP = np.array(
    [_char_to_symbol(chr(code_point)) for code_point in range(1 << 16)], dtype=np.uint8
)


def encode_symbols(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return concatenated symbol IDs, one per code point, and the text offsets. All digits map to the same symbol."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    return _SYMBOL_LOOKUP.take(code_points, mode="clip"), lengths_to_offsets(
        [len(text) for text in texts]
    )


def _softsign(values: np.ndarray, scratch: np.ndarray, out: np.ndarray) -> None:
    np.abs(values, out=scratch)
    scratch += SOFTSIGN_SCALE
    np.divide(values, scratch, out=out)


def _softsign_derivative(activations: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(activations)) / SOFTSIGN_SCALE


@dataclass(frozen=True)
class Tagger:
    """A BiLSTM-CRF model that tags spans of the entity types in ``kinds``.

    Attributes:
        embeddings: Shape (features, symbols). The ``PADDING`` embedding is zero, so padding keeps a zero state at zero.
        gates: Shape (directions, 4 * hidden, hidden + features), in input, forget, output, candidate order.
        output: Shape (directions, tags, hidden).
        bias: One value per tag.
        transitions: Indexed by (previous tag, next tag).
    """

    kinds: tuple[str, ...]
    embeddings: np.ndarray
    gates: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    transitions: np.ndarray

    @classmethod
    def untrained(
        cls,
        kinds: Sequence[str],
        hidden: int,
        features: int,
        chance: np.random.Generator,
    ) -> Tagger:
        """Initialize a model that predicts no spans. Letters of the same case start with similar embeddings."""
        num_tags = 2 * len(kinds) + 1
        embeddings = chance.normal(0, 1, (features, NUM_SYMBOLS))
        for start, non_ascii in ((ord("a"), 128), (ord("A"), 129)):
            embeddings[:, start : start + 26] = (
                embeddings[:, start : start + 26] / 4 + embeddings[:, [non_ascii]]
            )
        embeddings[0], embeddings[:, PADDING] = 1, 0
        gates = chance.normal(
            0, 0.5 / np.sqrt(hidden + features), (2, 4 * hidden, hidden + features)
        )
        gates[:, hidden : 2 * hidden, hidden] = 1
        bias = np.where(np.arange(num_tags) == 0, 2.0, 0.0)[:, None]
        weights = (
            embeddings,
            gates,
            np.zeros((2, num_tags, hidden)),
            bias,
            np.zeros((num_tags, num_tags)),
        )
        return cls(tuple(kinds), *[array.astype(np.float32) for array in weights])

    @property
    def weights(self) -> list[np.ndarray]:
        """The trainable parameters."""
        return [self.embeddings, self.gates, self.output, self.bias, self.transitions]

    def window_scores(
        self, windows: np.ndarray, margin: int = 0, trace: list | None = None
    ) -> np.ndarray:
        """Compute emission scores of shape (positions, tags, windows). The ``margin`` at each end is context only.

        Every step reuses the same buffers of shape (units, directions, windows) so that they stay in the CPU cache.
        Gate activations and the hidden state are stored at twice their value to avoid rescaling them. If ``trace``
        is given, each step's state, gates and previous cell state are appended to it.
        """
        units = self.output.shape[2]
        lookup = 2 * self.embeddings.T.copy()
        gate_weights = self.gates / 2
        output_weights = self.output / 2
        sizes = self.gates.shape[2], 4 * units, 4 * units, units, units
        state, gates, scratch, cell, cell_act = (
            np.zeros((n, 2, windows.shape[1]), lookup.dtype) for n in sizes
        )
        (hidden, features), ifo_gates = np.split(state, [units]), gates[:-units]
        i_gate, f_gate, o_gate, candidate = np.split(gates, 4)
        scores = np.tile(self.bias, (len(windows), 1, windows.shape[1]))
        bidirectional_inputs = np.stack([windows, windows[::-1]], axis=1)[
            : len(windows) - margin
        ]
        for symbols, forward_scores, backward_scores in zip(
            bidirectional_inputs, scores, scores[::-1]
        ):
            features[:] = lookup.take(symbols, axis=0).transpose(2, 0, 1)
            np.matmul(gate_weights, state.swapaxes(0, 1), out=gates.swapaxes(0, 1))
            _softsign(gates, scratch, out=gates)
            if trace is not None:
                trace.append(
                    [array.swapaxes(0, 1).copy() for array in (state / 2, gates, cell)]
                )
            ifo_gates += 1
            cell *= f_gate
            cell += np.multiply(i_gate, candidate, out=i_gate)
            cell *= 0.5
            _softsign(cell, cell_act, out=cell_act)
            emissions = output_weights @ np.multiply(
                o_gate, cell_act, out=hidden
            ).swapaxes(0, 1)
            forward_scores += emissions[0]
            backward_scores += emissions[1]
        return scores[margin : len(windows) - margin]

    def text_scores(
        self, symbols: np.ndarray, offsets: np.ndarray, stride: int, margin: int
    ) -> np.ndarray:
        """Compute emission scores of shape (tags, characters) for full texts.

        Each sliding window scores ``stride`` characters, with ``margin`` characters of context from the same text on
        either side.
        """
        window_counts = -(-np.diff(offsets) // stride)
        text_start = np.repeat(offsets[:-1], window_counts)
        text_end = np.repeat(offsets[1:], window_counts)
        start = (
            text_start
            + concat_ranges(np.zeros_like(window_counts), window_counts) * stride
        )
        length = np.minimum(stride, text_end - start)
        window_view = sliding_window_view(
            np.pad(symbols, (margin, stride + margin)), stride + 2 * margin
        )
        left_extent = start - text_start
        right_extent = np.minimum(length + margin, text_end - start)

        scores = np.empty((len(self.bias), len(symbols)), dtype=self.bias.dtype)
        by_length = np.argsort(-length, kind="stable")
        for batch_start in range(0, len(by_length), WINDOWS_PER_BATCH):
            batch_idx = by_length[batch_start : batch_start + WINDOWS_PER_BATCH]
            steps = np.arange(-margin, length[batch_idx[0]] + margin)
            valid_mask = (-left_extent[batch_idx, None] <= steps) & (
                steps < right_extent[batch_idx, None]
            )
            windows = np.where(
                valid_mask, window_view[start[batch_idx], : len(steps)], PADDING
            )
            batch_scores = self.window_scores(windows.T, margin).transpose(2, 1, 0)
            for emissions, offset, size in zip(
                batch_scores, start[batch_idx].tolist(), length[batch_idx].tolist()
            ):
                scores[:, offset : offset + size] = emissions[:, :size]
        return scores

    def best_tags(self, scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Decode the highest-scoring tag sequence of each text, assuming an O tag before and after it.

        A run of entity tags can be on the best path only if it outscores a run of O tags. Cumulative sums of each
        position's maximum gain identify the candidate segments, which are then Viterbi-decoded as one batch.
        """
        transitions = self.transitions
        max_transition_gain = transitions.max() - transitions[0, 0]
        gains = np.append(
            0,
            np.cumsum(
                scores[1:].max(axis=0) - scores[0] + max_transition_gain, dtype=float
            ),
        )
        max_run_gain = np.maximum.accumulate(gains[:0:-1])[
            ::-1
        ] - np.minimum.accumulate(gains[:-1])
        positions = np.flatnonzero(max_run_gain + max_transition_gain > 0)
        start_idx = np.flatnonzero(
            (np.diff(positions, prepend=-2) > 1) | np.isin(positions, offsets)
        )
        lengths = np.diff(start_idx, append=len(positions))
        starts, lengths = (
            values[np.argsort(-lengths, kind="stable")]
            for values in (positions[start_idx], lengths)
        )
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))

        best_scores = np.tile(
            np.where(np.arange(len(transitions)) == 0, 0.0, -np.inf), (len(starts), 1)
        )
        backpointers = []
        for step, count in enumerate(active_counts):
            path_scores = best_scores[:count, :, None] + transitions
            backpointers.append(path_scores.argmax(axis=1).astype(np.uint8))
            best_scores[:count] = (
                path_scores.max(axis=1) + scores[:, starts[:count] + step].T
            )
        tags = np.zeros(scores.shape[1], dtype=np.uint8)
        current = (best_scores + transitions[:, 0]).argmax(axis=1)
        for step, count in reversed(list(enumerate(active_counts))):
            tags[starts[:count] + step] = current[:count]
            current[:count] = backpointers[step][np.arange(count), current[:count]]
        return tags

    def loss_and_gradients(
        self, windows: np.ndarray, tags: np.ndarray
    ) -> tuple[float, list[np.ndarray]]:
        """Return the negative log-likelihood of ``tags`` and its gradient with respect to each array in ``weights``."""
        units, trace = self.output.shape[2], []
        loss, d_scores, d_transitions = _crf_loss(
            self.window_scores(windows, trace=trace), tags, self.transitions
        )
        states, gates, prev_cells = map(np.stack, zip(*trace))
        (i_gate, f_gate, o_gate), candidate = (
            np.split((gates[:, :, :-units] + 1) / 2, 3, axis=2),
            gates[:, :, -units:],
        )
        cell_act = f_gate * prev_cells + i_gate * candidate
        _softsign(cell_act, np.empty_like(cell_act), out=cell_act)
        d_emissions = np.stack([d_scores, d_scores[::-1]], axis=1)
        d_output = (d_emissions @ (o_gate * cell_act).swapaxes(2, 3)).sum(axis=0)

        d_states = np.zeros_like(states, shape=(len(states) + 1, *states.shape[1:]))
        d_states[1:, :, :units] = self.output.swapaxes(1, 2) @ d_emissions
        # Mask padded steps with a zero state: no weight affects them, and backpropagating through them could overflow.
        derivatives = _softsign_derivative(gates) * states.any(axis=2, keepdims=True)
        d_gates = derivatives * np.concatenate(
            [candidate / 2, prev_cells / 2, cell_act / 2, i_gate], axis=2
        )
        dh_dc = o_gate * _softsign_derivative(cell_act)
        d_cell = 0
        gate_weights_t = self.gates.swapaxes(1, 2).copy()
        for step in reversed(range(len(windows))):
            d_hidden = d_states[step + 1, :, :units]
            d_cell = d_cell + d_hidden * dh_dc[step]
            d_gates[step] *= np.concatenate([d_cell, d_cell, d_hidden, d_cell], axis=1)
            d_states[step] += gate_weights_t @ d_gates[step]
            d_cell = d_cell * f_gate[step]

        d_features = (
            d_states[:-1, 0, units:] + d_states[:-1, 1, units:][::-1]
        ).swapaxes(0, 1)
        d_embeddings = np.stack(
            [
                np.bincount(windows.ravel(), feature.ravel(), NUM_SYMBOLS)
                for feature in d_features
            ]
        )
        d_embeddings[:, PADDING] = 0
        d_gate_weights = (d_gates @ states.swapaxes(2, 3)).sum(axis=0)
        return loss, [
            d_embeddings,
            d_gate_weights,
            d_output,
            d_scores.sum(axis=(0, 2))[:, None],
            d_transitions,
        ]


def _crf_loss(
    scores: np.ndarray, tags: np.ndarray, transitions: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the negative log-likelihood and its score and transition gradients with forward-backward."""
    max_scores = scores.max(axis=1, keepdims=True)
    one_hot = (tags[:, None] == np.arange(len(transitions))[:, None]).astype(
        scores.dtype
    )
    outside = np.zeros_like(scores[:1])
    outside[:, 0] = 1
    exp_scores = np.concatenate(
        [outside, np.exp(np.maximum(scores - max_scores, -30)), outside]
    )
    gold_path = np.concatenate([outside, one_hot, outside])
    exp_transitions = np.exp(transitions)

    forward = exp_scores.copy()
    backward = np.ones_like(exp_scores)
    normalizers = np.ones_like(exp_scores[:, :1])
    for step in range(1, len(exp_scores)):
        forward[step] *= exp_transitions.T @ forward[step - 1]
        normalizers[step] = forward[step].sum(axis=0)
        forward[step] /= normalizers[step]
    exp_scores /= normalizers
    for step in range(len(exp_scores) - 1, 0, -1):
        backward[step - 1] = exp_transitions @ (exp_scores[step] * backward[step])

    expected = exp_transitions * (
        forward[:-1] @ (exp_scores * backward)[1:].swapaxes(1, 2)
    ).sum(axis=0)
    observed = (gold_path[:-1] @ gold_path[1:].swapaxes(1, 2)).sum(axis=0)
    loss = (
        np.log(normalizers).sum()
        + max_scores.sum()
        - (scores * one_hot).sum()
        - (observed * transitions).sum()
    )
    return float(loss), (forward * backward)[1:-1] - one_hot, expected - observed


def train(
    tagger: Tagger, batches: Sequence[tuple[np.ndarray, np.ndarray]], lr: float
) -> None:
    """Train the model in place on (windows, tags) batches using Adam with gradient clipping and learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in tagger.weights] for _ in range(2)
    )
    for step, (windows, tags) in enumerate(batches, start=1):
        _, gradients = tagger.loss_and_gradients(windows, tags)
        grad_norm = np.sqrt(
            sum(np.square(gradient, dtype=float).sum() for gradient in gradients)
        )
        step_size = (
            lr
            * min(1, 2 * (1 - (step - 1) / len(batches)))
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for param, gradient, exp_avg, exp_avg_sq in zip(
            tagger.weights, gradients, first_moments, second_moments
        ):
            clipped = gradient / max(grad_norm, windows.shape[1])
            exp_avg += 0.1 * (clipped - exp_avg)
            exp_avg_sq += 0.01 * (clipped**2 - exp_avg_sq)
            param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-6)
        np.clip(
            tagger.transitions,
            -TRANSITION_LIMIT,
            TRANSITION_LIMIT,
            out=tagger.transitions,
        )
