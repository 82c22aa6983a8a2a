"""A causal self-attention language model that is small enough to train on a whole corpus.

Each text is split into overlapping windows. A window predicts only its last ``STRIDE`` tokens, so
every token is scored exactly once, with a context of ``OVERLAP`` + 1 to ``WINDOW`` tokens.
Masked attention runs on the windows of many texts at once, as batched matrix multiplications.

There is one head with a learned relative position bias. Its key and value projections are folded
into the query and into the following tanh layer, which is lossless with a single head. The
hierarchical softmax predicts a frequency class and then a token within it (Mikolov et al., ICASSP
2011), so probabilities are exact at the cost of about a hundred logits per token.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from loanlens.llm import arrays
from loanlens.llm.adam import Weights

STRIDE, OVERLAP = 12, 4
WINDOW = OVERLAP + STRIDE
WINDOWS_PER_BATCH = 1024
# Block sizes chosen so that the window activations, or the token logits, fit in the CPU cache.
_WINDOWS_AT_ONCE, _TOKENS_AT_ONCE = 256, 2512
_WIDTH, _HIDDEN, _CLASSES = 8, 16, 24

# Clipping scores and output weights to these bounds prevents float32 overflow in exponentials.
_MAX_SCORE, _MAX_OUTPUT_WEIGHT = 30.0, 4.0
_LEAST_CHANCE = 1e-90
# Logits are converted to base 2 because exp2 is cheaper than exp.
_BITS_PER_NAT = math.log2(math.e)

_DISTANCE = np.arange(OVERLAP, WINDOW)[:, None] - np.arange(WINDOW)
_IS_VISIBLE = _DISTANCE >= 0


class Windows(NamedTuple):
    """Rows of ``WINDOW`` + 1 symbols, with a mask of non-padding tokens in the last ``STRIDE``."""

    symbols: np.ndarray
    is_scored: np.ndarray

    def batches(self, order: np.ndarray) -> Iterator["Windows"]:
        """Yield the rows in ``order``, in batches of nearly equal size."""
        for rows in np.array_split(order, max(-(-len(order) // WINDOWS_PER_BATCH), 1)):
            yield Windows(
                self.symbols.take(rows, axis=0), self.is_scored.take(rows, axis=0)
            )

    def blocks(self) -> list[slice]:
        """Return the row slices to process in each attention pass."""
        starts = range(0, len(self.symbols), _WINDOWS_AT_ONCE)
        return [slice(start, start + _WINDOWS_AT_ONCE) for start in starts]


class _Activations(NamedTuple):
    embedded: np.ndarray
    keys: np.ndarray
    current: np.ndarray
    queries: np.ndarray
    affinities: np.ndarray
    scale: np.ndarray
    context: np.ndarray
    hidden: np.ndarray


@dataclass(frozen=True)
class AttentionModel:
    """A language model over *symbols*: token ids ranked by training frequency.

    All unseen ids map to one symbol and split its probability evenly. ``share`` is the log of each
    id's share of its symbol's probability.
    """

    weights: Weights
    symbol_of: np.ndarray
    share: np.ndarray
    class_offsets: np.ndarray
    end_id: int

    @classmethod
    def from_counts(
        cls, counts: np.ndarray, end_id: int, seed: int = 0
    ) -> "AttentionModel":
        """Initialize a model that predicts the smoothed unigram distribution of ``counts``."""
        n_seen = np.count_nonzero(counts)
        ranked_ids = np.argsort(-counts, kind="stable")
        symbol_of = np.minimum(np.argsort(ranked_ids), n_seen).astype(np.uint16)
        smoothed = counts[ranked_ids[: n_seen + 1]] + 0.5
        sqrt_counts = np.sqrt(smoothed)
        classes = (
            (sqrt_counts.cumsum() - sqrt_counts) * _CLASSES / sqrt_counts.sum()
        ).astype(int)
        class_offsets = arrays.run_offsets(arrays.run_start_mask(classes))
        class_counts = arrays.row_sums(smoothed, class_offsets)

        def init_output_layer(probs: np.ndarray) -> np.ndarray:
            return np.column_stack([np.zeros((len(probs), _HIDDEN - 1)), np.log(probs)])

        rng = np.random.default_rng(seed)
        weights = {
            "embedding": rng.normal(0, 0.3, (len(smoothed), _WIDTH)),
            "query": rng.normal(0, 0.05, (_WIDTH, _WIDTH)),
            "distance": -np.abs(np.log1p(np.arange(WINDOW)) - np.log(2)) * 2,
            "from_current": np.eye(_WIDTH, _HIDDEN),
            "from_context": rng.normal(0, 0.1, (_WIDTH, _HIDDEN)),
            "classes": init_output_layer(class_counts / class_counts.sum()),
            "members": init_output_layer(
                smoothed / class_counts.repeat(np.diff(class_offsets))
            ),
        }
        weights = {name: values.astype(np.float32) for name, values in weights.items()}
        log_share = -np.log(np.bincount(symbol_of))[symbol_of].astype(np.float32)
        return cls(weights, symbol_of, log_share, class_offsets, end_id)

    def windows(self, ids: np.ndarray, offsets: np.ndarray) -> Windows:
        """Split texts into overlapping windows, padding both ends of each text with ``end_id``."""
        sizes = np.diff(offsets)
        n_windows = -(-sizes // STRIDE)
        padded_sizes = OVERLAP + 1 + n_windows * STRIDE
        pad_counts = np.append(0, n_windows * STRIDE - sizes) + OVERLAP + 1
        symbols = self.symbol_of.take(
            np.insert(ids, offsets.repeat(pad_counts), self.end_id)
        )
        local_starts = STRIDE * arrays.concat_ranges(0, n_windows)
        starts = (
            arrays.sizes_to_offsets(padded_sizes)[:-1].repeat(n_windows) + local_starts
        )
        is_scored = (
            np.arange(STRIDE) < (sizes.repeat(n_windows) - local_starts)[:, None]
        )
        return Windows(sliding_window_view(symbols, WINDOW + 1)[starts], is_scored)

    def log_probabilities(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each token's natural log probability, given the preceding tokens in its text."""
        windows, results = self.windows(ids, offsets), []
        for batch in windows.batches(np.arange(len(windows.symbols))):
            states = self._unset_states(batch)
            for block in batch.blocks():
                self._attend(batch.symbols[block], states[block])
            positions, targets = _sort_by_symbol(batch)
            probs = np.ones(len(positions))
            for _, _, tokens, _, target_idx, exp_logits in self._decisions(
                states, positions, targets
            ):
                probs[tokens] *= exp_logits.take(target_idx) / exp_logits.sum(0)
            probs_by_position = np.empty(batch.is_scored.size)
            probs_by_position[positions] = probs
            results.append(probs_by_position[batch.is_scored.ravel()])
        return np.log(np.concatenate(results).clip(_LEAST_CHANCE)) + self.share.take(
            ids
        )

    def gradients(self, batch: Windows) -> Weights:
        """Compute the gradient of the negative log-likelihood, summed over a batch's tokens."""
        weights = self.weights
        states = self._unset_states(batch)
        cache = [
            self._attend(batch.symbols[block], states[block])
            for block in batch.blocks()
        ]
        gradients = {name: np.zeros_like(values) for name, values in weights.items()}
        positions, targets = _sort_by_symbol(batch)
        d_sorted = np.zeros((len(positions) + 1, _HIDDEN), states.dtype)
        softmax_blocks = self._decisions(states, positions, targets)
        for layer, rows, tokens, hidden, target_idx, d_logits in softmax_blocks:
            d_logits *= 1 / d_logits.sum(0)
            d_logits.ravel()[target_idx] -= 1
            gradients[layer][rows] += d_logits @ hidden
            d_sorted[tokens] += d_logits.T @ weights[layer][rows]
        inverse_idx = np.full(batch.is_scored.shape, len(positions))
        inverse_idx.ravel()[positions] = np.arange(len(positions))

        d_embedded = np.empty((_WIDTH, len(batch.symbols), WINDOW), states.dtype)
        for block, activations in zip(batch.blocks(), cache):
            d_hidden = d_sorted.take(inverse_idx[block], axis=0)
            d_embedded[:, block] = self._back(
                activations, d_hidden, gradients
            ).transpose(2, 0, 1)
        symbols = batch.symbols[:, :-1].ravel().astype(np.int64)
        for d_embedding, column in zip(gradients["embedding"].T, d_embedded):
            np.add.at(d_embedding, symbols, column.ravel())
        return gradients

    def keep_in_bounds(self) -> None:
        """Clip the output weights in place. Must be called after each training step."""
        for layer in ("classes", "members"):
            values = self.weights[layer][:, :-1]
            values.clip(-_MAX_OUTPUT_WEIGHT, _MAX_OUTPUT_WEIGHT, out=values)

    def _unset_states(self, batch: Windows) -> np.ndarray:
        return np.empty(
            (len(batch.symbols), STRIDE, _HIDDEN), self.weights["embedding"].dtype
        )

    def _attend(self, symbols: np.ndarray, hidden: np.ndarray) -> _Activations:
        """Run the forward pass on a block of windows, writing their states into ``hidden``."""
        weights = self.weights
        embedded = weights["embedding"].take(symbols[:, :-1], axis=0)
        # For matrices this small, multiplying by the identity transposes faster than copying.
        keys = embedded.mT @ np.eye(WINDOW, dtype=hidden.dtype)
        current = embedded[:, OVERLAP:].copy()
        queries = _flat_matmul(current, weights["query"])
        scores = queries @ keys
        if max(scores.max(), -scores.min()) > _MAX_SCORE:
            scores.clip(-_MAX_SCORE, _MAX_SCORE, out=scores)
        scores += np.where(_IS_VISIBLE, weights["distance"][_DISTANCE], -np.inf)
        affinities = np.exp(scores, out=scores)
        # For rows this short, a matmul with ones is faster than summing and broadcasting.
        scale = 1 / _flat_matmul(affinities, np.ones((WINDOW, _WIDTH), scores.dtype))
        context = affinities @ embedded
        context *= scale
        preactivations = _flat_matmul(current, weights["from_current"])
        preactivations += _flat_matmul(context, weights["from_context"])
        np.tanh(preactivations, out=hidden)
        # The last unit is constant, which makes the last output weight a bias.
        hidden[..., -1] = 1
        return _Activations(
            embedded, keys, current, queries, affinities, scale, context, hidden
        )

    def _back(
        self, cache: _Activations, d_hidden: np.ndarray, gradients: Weights
    ) -> np.ndarray:
        """Backpropagate a block, add to ``gradients`` and return the embedded inputs' gradient."""

        def backprop_linear(layer: str, d_output: np.ndarray) -> np.ndarray:
            return _flat_matmul(d_output, self.weights[layer].T.copy())

        d_hidden *= np.subtract(
            1, np.square(cache.hidden, out=cache.hidden), out=cache.hidden
        )
        d_context = backprop_linear("from_context", d_hidden)
        d_context *= cache.scale
        d_scores = d_context @ cache.keys
        d_scores -= _flat_matmul(
            d_context * cache.context, np.ones((_WIDTH, WINDOW), d_hidden.dtype)
        )
        d_scores *= cache.affinities
        d_queries = d_scores @ cache.embedded
        d_embedded = cache.affinities.mT @ d_context
        d_embedded += d_scores.mT @ cache.queries
        d_embedded[:, OVERLAP:] += backprop_linear(
            "from_current", d_hidden
        ) + backprop_linear("query", d_queries)
        gradients["query"] += _weight_gradient(cache.current, d_queries)
        gradients["distance"] += np.bincount(
            _DISTANCE[_IS_VISIBLE], d_scores.sum(0)[_IS_VISIBLE]
        )
        gradients["from_current"] += _weight_gradient(cache.current, d_hidden)
        gradients["from_context"] += _weight_gradient(cache.context, d_hidden)
        return d_embedded

    def _decisions(
        self, states: np.ndarray, positions: np.ndarray, targets: np.ndarray
    ) -> Iterator:
        """Yield each softmax's layer, rows, tokens, states, flat target indices and exp(logits)."""
        bounds = targets.searchsorted(self.class_offsets)
        classes = arrays.row_indices(bounds)
        layer_targets = {
            "classes": classes,
            "members": targets - self.class_offsets.take(classes),
        }
        class_rows = [slice(*ends) for ends in pairwise(self.class_offsets.tolist())]
        column_idx = np.arange(_TOKENS_AT_ONCE)
        for start in range(0, len(positions), _TOKENS_AT_ONCE):
            block = positions[start : start + _TOKENS_AT_ONCE]
            hidden = states.reshape(-1, _HIDDEN).take(block, axis=0)
            features = hidden.T.copy()
            spans = zip(
                class_rows, pairwise((bounds - start).clip(0, len(block)).tolist())
            )
            member_spans = [
                ("members", rows, low, high)
                for rows, (low, high) in spans
                if low < high
            ]
            for layer, rows, low, high in [
                ("classes", slice(None), 0, len(block)),
                *member_spans,
            ]:
                tokens = slice(start + low, start + high)
                size = high - low
                target_idx = layer_targets[layer][tokens] * size + column_idx[:size]
                logits = (self.weights[layer][rows] * _BITS_PER_NAT) @ features[
                    :, low:high
                ]
                yield layer, rows, tokens, hidden[low:high], target_idx, np.exp2(
                    logits, out=logits
                )


def _sort_by_symbol(batch: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat positions and symbols of the scored tokens, sorted by symbol."""
    positions = np.flatnonzero(batch.is_scored).astype(np.uint32)
    symbols = batch.symbols[:, -STRIDE:].ravel()[batch.is_scored.ravel()]
    sorted_keys = np.sort(symbols.astype(np.uint32) << 16 | positions)
    return (sorted_keys & 0xFFFF).astype(np.int64), (sorted_keys >> 16).astype(np.int64)


def _flat_matmul(inputs: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``inputs @ matrix`` as a single 2-D matmul instead of one per window."""
    return (inputs.reshape(-1, len(matrix)) @ matrix).reshape(len(inputs), STRIDE, -1)


def _weight_gradient(inputs: np.ndarray, d_output: np.ndarray) -> np.ndarray:
    return inputs.reshape(-1, inputs.shape[-1]).T @ d_output.reshape(
        -1, d_output.shape[-1]
    )
