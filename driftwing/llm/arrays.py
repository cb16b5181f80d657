"""Small tools for ragged arrays, and for cutting batches of texts into words inside a task."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """All numbers of several half-open ranges, one range after the other."""
    offsets = lengths_to_offsets(stops - starts)
    return np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])


def build_list_array(values: pa.Array, lengths) -> pa.ListArray:
    """`values` cut into consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def get_list_lengths(lists: pa.ListArray) -> np.ndarray:
    """The number of values in each list."""
    return pc.list_value_length(lists).to_numpy()


def get_flat_bytes(values: pa.Array) -> np.ndarray:
    """The bytes of all values of a binary array without nulls, in a row and without a copy."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int64 if values.type == pa.large_binary() else np.int32
    )
    first, last = offsets[[values.offset, values.offset + len(values)]]
    return np.frombuffer(data, np.uint8)[first:last]


def concat_lists(lists: pa.ListArray, counts) -> pa.ListArray:
    """Join each next `count` lists into one."""
    return build_list_array(
        lists.flatten(),
        np.diff(
            lengths_to_offsets(get_list_lengths(lists))[lengths_to_offsets(counts)]
        ),
    )


def filter_list_values(lists: pa.ListArray, wanted: pa.BooleanArray) -> pa.ListArray:
    """The same lists with only those values for which the flat `wanted` holds."""
    kept_before = lengths_to_offsets(wanted.to_numpy(zero_copy_only=False))
    lengths = np.diff(kept_before[lengths_to_offsets(get_list_lengths(lists))])
    return build_list_array(lists.flatten().filter(wanted), lengths)


def _drop_empty_values(lists: pa.ListArray) -> pa.ListArray:
    return filter_list_values(lists, pc.not_equal(pc.binary_length(lists.flatten()), 0))


def split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    """Each text's runs of characters other than ASCII white space."""
    return _drop_empty_values(pc.ascii_split_whitespace(texts))


class TokenizedWords(NamedTuple):
    """Every word of some texts, as the `row` of its text and its `slot` in `vocabulary`."""

    row: np.ndarray
    slot: np.ndarray
    vocabulary: pa.StringArray


def extract_normalized_words(texts: pa.Array) -> TokenizedWords:
    """The lower-cased runs of letters, marks and digits.

    The slow Unicode work is done once per distinct spelling rather than once per occurrence.
    """
    spaced = split_on_whitespace(texts)
    spellings = pc.dictionary_encode(spaced.flatten())
    lowered = pc.utf8_lower(spellings.dictionary)
    parts = _drop_empty_values(pc.split_pattern_regex(lowered, r"[^\pL\pM\pN]+"))
    words = pc.dictionary_encode(parts.flatten())
    slots = build_list_array(words.indices, get_list_lengths(parts)).take(
        spellings.indices
    )
    by_text = concat_lists(slots, get_list_lengths(spaced))
    rows = np.repeat(np.arange(len(texts)), get_list_lengths(by_text))
    return TokenizedWords(rows, by_text.flatten().to_numpy(), words.dictionary)
