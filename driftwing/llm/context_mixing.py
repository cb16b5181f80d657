"""Numerical routines for a context-mixing model (Mahoney, 2005), vectorised over batches of texts.

Each predictor hashes a context and the current partial byte to a slot of next-symbol counts, which
give the log-odds of each bit. Order-n byte contexts are looked up in a table; log-odds for the
current word come from `word_contexts`. A mixer computes a weighted sum of the log-odds, with
weights gated by bit position and by whether the word prefix is known, and an adaptive probability
map (APM) calibrates the result. The mixer and APM are trained online and reset for every text, so
a score does not depend on the other texts in the batch.

All log-odds refer to the observed bit, so the bits themselves never need to be unpacked.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from driftwing.llm.arrays import lengths_to_offsets

# Context lengths in bytes. One more predictor, the last, uses the current word as its context.
ORDERS = (2, 3, 5)
PREDICTORS = len(ORDERS) + 1
# Initial weights for an unknown word prefix, and the deltas added for a known one.
START_WEIGHTS = ((0.15, 0.4, 0.3, 0.3), (-0.15, -0.35, -0.15, 0.5))
END = b"\n"

# Number of bytes between mixer and APM updates.
STEP_BYTES = 64
_MIXER_RATE, _MAP_RATE = 0.003, 0.002
# The APM is piecewise linear: it sums the log-odds clipped to each knot, weighted by learned gains.
# The gain limits bound its output to +/-20, so multiplying the odds of four bits cannot overflow.
_KNOTS = np.float32([[2], [12]])
_START_GAINS, _LEAST_GAINS, _GREATEST_GAINS = np.float32(
    [[0, 1], [-0.2, 0.25], [1, 1.5]]
)
# Each text's weight matrix maps (predictor, bit) to (weight set, bit), for matching bits only.
_SAME_BIT = np.tile(np.eye(8, dtype=np.float32), (PREDICTORS, 2))
_TEXTS_AT_ONCE = 64
_COUNT_BYTES = 2**14
# Log-odds are quantised to multiples of this unit. Counts are smoothed with the pseudo-count.
_UNIT, _PSEUDO_COUNT = 1 / 12, 0.3
_LEAD_IN = END * 8
_CONTEXT_MASKS = np.uint64([[256**order - 1] for order in ORDERS])
_ORDER_NUMBERS = np.arange(len(ORDERS), dtype=np.uint64)[:, None]
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _flatten_texts(
    texts: list[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate the texts into one padded buffer.

    Return the bytes, each byte's 8-byte history as an integer, and the texts' offsets and lengths.
    """
    buffer = _LEAD_IN + _LEAD_IN.join(texts) + END * STEP_BYTES
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    history = np.ndarray(len(buffer) - len(_LEAD_IN), ">u8", buffer, strides=(1,))
    starts = lengths_to_offsets(lengths + len(_LEAD_IN))[:-1]
    return np.frombuffer(buffer, np.uint8)[len(_LEAD_IN) :], history, starts, lengths


def _get_cell_indices(
    values: np.ndarray, history: np.ndarray, slot_bits: int
) -> np.ndarray:
    """Return the table indices of each byte's high and low nibble for every context order."""
    slots = history.astype(np.uint64).ravel() & _CONTEXT_MASKS
    slots *= GOLDEN
    slots >>= 64 - slot_bits
    slots |= _ORDER_NUMBERS << slot_bits
    slots <<= 4
    values = values.astype(np.uint64).ravel()
    cells = np.empty((len(ORDERS), 2, len(values)), np.uint64)
    np.bitwise_or(slots, values >> 4, out=cells[:, 0])
    np.bitwise_xor(slots, values + 16, out=cells[:, 1])
    return cells.view(np.int64)


def get_table_size(slot_bits: int) -> int:
    """Return the total number of table cells across all context orders."""
    return len(ORDERS) * 16 << slot_bits


def add_counts(counts: np.ndarray, texts: list[bytes], slot_bits: int) -> None:
    """Increment `counts` in place for every nibble of the texts in each of its contexts."""
    values, history, starts, lengths = _flatten_texts(texts)
    boundaries = np.zeros(len(values), np.int8)
    boundaries[starts], boundaries[starts + lengths] = 1, -1
    is_text = np.cumsum(boundaries, dtype=np.int8).view(bool)
    for start in range(0, len(values), _COUNT_BYTES):
        chunk = slice(start, start + _COUNT_BYTES)
        cells = _get_cell_indices(
            values[chunk][is_text[chunk]], history[chunk][is_text[chunk]], slot_bits
        )
        np.add.at(counts, cells.ravel(), counts.dtype.type(1))


def quantised_log_odds(
    bit_counts: np.ndarray, opposite_counts: np.ndarray, step: int = 1
) -> np.ndarray:
    """Return a bit's smoothed log-odds, quantised to multiples of `step` units."""
    steps = (
        np.log(bit_counts + _PSEUDO_COUNT) - np.log(opposite_counts + _PSEUDO_COUNT)
    ) / (step * _UNIT)
    return (step * np.rint(steps).clip(-(127 // step), 127 // step)).astype(np.int8)


def pack_log_odds(counts: np.ndarray) -> np.ndarray:
    """Return the log-odds of the four bits of each cell's nibble, packed into a uint32."""
    slots = counts.reshape(-1, 16)
    nibbles = np.arange(16)
    log_odds = np.empty((len(slots), 16, 4), np.int8)
    for bit in range(4):
        prefix_counts = slots.reshape(len(slots), 2 << bit, -1).sum(axis=2)
        prefixes = nibbles >> (3 - bit)
        log_odds[:, :, bit] = quantised_log_odds(
            prefix_counts[:, prefixes], prefix_counts[:, prefixes ^ 1]
        )
    return log_odds.view(np.uint32).ravel()


def _mix(
    inputs: np.ndarray, gate: np.ndarray, weights: np.ndarray, gains: np.ndarray
) -> np.ndarray:
    """Return the per-byte log loss in nats for one step, updating `weights` and `gains` in place.

    The first axis always indexes texts. The second weight set applies where `gate` is 1.
    """
    n, inputs = len(inputs), inputs.swapaxes(1, 2)
    by_weight_set = weights.swapaxes(1, 2) @ inputs
    logits = by_weight_set[:, 8:] * gate
    logits += by_weight_set[:, :8]
    clipped = (
        logits.reshape(1, -1)
        .clip(-_KNOTS, _KNOTS)
        .reshape(len(_KNOTS), n, -1)
        .swapaxes(0, 1)
    )
    error = np.exp(-gains @ clipped)
    inverse_prob = 1 + error
    error /= inverse_prob

    gains += _MAP_RATE * (error @ clipped.swapaxes(1, 2))
    gains.clip(_LEAST_GAINS, _GREATEST_GAINS, out=gains)
    by_weight_set[:, :8] = error = error.reshape(logits.shape)
    np.multiply(error, gate, out=by_weight_set[:, 8:])
    weights += (
        _MIXER_RATE * _UNIT**2 * _SAME_BIT * (inputs @ by_weight_set.swapaxes(1, 2))
    )
    return (
        np.log(inverse_prob.reshape(n, 4, -1).prod(axis=1))
        .reshape(n, 2, -1)
        .sum(axis=1)
    )


def _build_mixer_inputs(
    order_inputs: np.ndarray, word_inputs: np.ndarray
) -> np.ndarray:
    """Unpack the log-odds into a float array of shape (texts, bytes, 8 * PREDICTORS)."""
    packed = np.empty((*word_inputs.shape, PREDICTORS), np.int64)
    nibble_view = packed.view(np.uint32).reshape(word_inputs.size, -1)
    for i, nibble_log_odds in enumerate(order_inputs.reshape(-1, word_inputs.size)):
        nibble_view[:, i] = nibble_log_odds
    packed[..., -1] = word_inputs
    return packed.view(np.int8).astype(np.float32)


def compute_code_lengths(
    texts: list[bytes], word_log_odds: np.ndarray, table: np.ndarray, slot_bits: int
) -> np.ndarray:
    """Return each text's code length in bits under the model.

    `word_log_odds` has one integer per byte of text. It packs the word predictor's eight log-odds,
    and its lowest bit flags whether the word prefix is known.
    """
    values, history, starts, lengths = _flatten_texts(texts)
    nats = np.zeros(len(texts))
    positions = np.arange(STEP_BYTES)
    offsets = lengths_to_offsets(lengths)
    values, history = (
        sliding_window_view(array, STEP_BYTES) for array in (values, history)
    )
    initial_weights = np.kron(START_WEIGHTS, _UNIT * np.eye(8)).T.astype(
        np.float32, order="C"
    )
    longest_first = np.argsort(-lengths, kind="stable")
    for batch_start in range(0, len(texts), _TEXTS_AT_ONCE):
        batch = longest_first[batch_start : batch_start + _TEXTS_AT_ONCE]
        weights, gains = (
            np.tile(x, (len(batch), 1, 1)) for x in (initial_weights, _START_GAINS)
        )
        for step_start in range(0, lengths[batch[0]], STEP_BYTES):
            batch = batch[lengths[batch] > step_start]
            indices = starts[batch] + step_start
            n = len(batch)
            order_inputs = table.take(
                _get_cell_indices(values[indices], history[indices], slot_bits),
                mode="wrap",
            )
            word_inputs = word_log_odds.take(
                (offsets[batch] + step_start)[:, None] + positions, mode="clip"
            )
            is_known_prefix = (word_inputs & 1).astype(np.float32)[:, None]
            losses = _mix(
                _build_mixer_inputs(order_inputs, word_inputs & ~1),
                is_known_prefix,
                weights[:n],
                gains[:n],
            )
            nats[batch] += (
                losses * (positions < (lengths[batch] - step_start)[:, None])
            ).sum(axis=1)
    return nats / np.log(2)
