"""Pre-tokenization for byte-level BPE that avoids running the split regex over the full text."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from driftwing.llm.arrays import (
    concat_lists,
    get_list_lengths,
    build_list_array,
    lengths_to_offsets,
)

# The pre-tokenization regex used by the public byte-level BPE vocabularies.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ALPHANUMERIC = 1
_PUNCTUATION = 2
_SPACE = 4
_NEWLINE = 8
_VISIBLE = _ALPHANUMERIC | _PUNCTUATION
_KINDS = np.zeros(256, np.uint8)
_KINDS[0x21:0x7F] = [
    _ALPHANUMERIC if chr(c).isalnum() else _PUNCTUATION for c in range(0x21, 0x7F)
]
_KINDS[[ord(" "), ord("\n")]] = _SPACE, _NEWLINE


def get_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def split_independent_chunks(texts: pa.Array) -> pa.ListArray:
    """Split each text into chunks that `PATTERN` can process independently with the same result.

    The pattern has no lookbehind and uses lookahead only after whitespace, so these ASCII-only
    boundaries are safe: between a visible character and whitespace, before a space that precedes
    a visible character, between an alphanumeric character and punctuation, and after a single
    newline between visible characters. Most resulting chunks are a single pre-token.
    """
    texts = texts.cast(pa.string())
    text_offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][
        : len(texts) + 1
    ]
    data = texts.buffers()[2][text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]
    kinds = _KINDS.take(np.frombuffer(data, np.uint8))
    is_visible, is_space, is_newline = (
        kinds & kind != 0 for kind in (_VISIBLE, _SPACE, _NEWLINE)
    )

    is_text_start = np.zeros(len(kinds) + 1, bool)
    is_text_start[text_offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= is_visible[:-1] & (is_space | is_newline)[1:]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:] & ~is_text_start[1:-1]
    is_boundary[1:-1] |= (kinds[:-1] == _ALPHANUMERIC) & (kinds[1:] == _PUNCTUATION)
    is_boundary[2:-1] |= is_visible[:-2] & is_newline[1:-1] & is_visible[2:]

    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), data
    )
    return build_list_array(
        chunks, np.diff(np.searchsorted(chunk_offsets, text_offsets))
    )


def is_single_pretoken(chunks: pa.Array) -> pa.BooleanArray:
    """Flag chunks that are trivially one pre-token: Latin letters with an optional leading space."""
    return pc.match_substring_regex(chunks, r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$")


def pretokens(texts: pa.Array) -> pa.ListArray:
    """Return the dictionary-encoded matches of `PATTERN` in each text.

    The regex runs once per distinct chunk, skipping chunks that are trivially a single word.
    """
    chunks = split_independent_chunks(texts)
    encoded_chunks = pc.dictionary_encode(chunks.flatten())
    is_word = is_single_pretoken(encoded_chunks.dictionary)
    chunks_to_split = encoded_chunks.dictionary.filter(pc.invert(is_word)).to_pylist()
    matches = pa.array(
        map(regex.compile(PATTERN).findall, chunks_to_split), pa.list_(pa.string())
    )
    words = encoded_chunks.dictionary.filter(is_word)

    encoded_tokens = pc.dictionary_encode(pa.concat_arrays([words, matches.flatten()]))
    lengths = np.concatenate([np.ones(len(words), np.int32), get_list_lengths(matches)])
    is_word = is_word.to_numpy(zero_copy_only=False)
    indices = np.where(
        is_word,
        lengths_to_offsets(is_word)[:-1],
        len(words) + lengths_to_offsets(~is_word)[:-1],
    )
    tokens_by_chunk = build_list_array(encoded_tokens, lengths).take(
        indices[encoded_chunks.indices.to_numpy()]
    )
    return concat_lists(tokens_by_chunk, get_list_lengths(chunks))
