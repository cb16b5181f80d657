"""A caching wrapper around the tokenizers library that avoids re-encoding repeated words."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from driftwing.llm.arrays import concat_lists, get_list_lengths, lengths_to_offsets
from driftwing.llm.corpus import MIB
from driftwing.llm.pretokens import split_independent_chunks, is_single_pretoken

_REMEMBERED_BYTES = 16 * MIB
_IDS_TYPE = pa.list_(pa.uint32())

# Byte-level vocabularies map visible Latin-1 bytes to themselves and the rest to code points 256+.
_VISIBLE = np.array(
    [chr(byte).isprintable() and byte != ord(" ") for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _VISIBLE, np.arange(256), 255 + np.cumsum(~_VISIBLE)
).astype("<u2")


def splits_by_pattern(tokenizer_json: str) -> bool:
    """Return whether the tokenizer splits text on the byte-level regex with no preprocessing."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
        == ("ByteLevel", False)
        and pre_tokenizer.get("use_regex", True)
        and not config["normalizer"]
        and all(token["special"] for token in config["added_tokens"])
    )


def _to_byte_level_strings(chunks: pa.Array) -> list[str]:
    data = np.frombuffer(b"".join(np.asarray(chunks.cast(pa.binary()))), np.uint8)
    ends = lengths_to_offsets(pc.binary_length(chunks).to_numpy())[1:]
    return (
        np.insert(_BYTE_TO_UNICODE[data], ends, 0)
        .tobytes()
        .decode("utf-16-le")
        .split("\0")[:-1]
    )


class TokenEncoder:
    """A tokenizer that caches the token ids of recent chunks when `splits_by_pattern` is true."""

    def __init__(self, tokenizer_json: str, in_chunks: bool) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.in_chunks = in_chunks
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._forget()

    def _forget(self) -> None:
        self.chunks, self.ids = pa.array([], pa.string()), pa.array([], _IDS_TYPE)

    def _encode_text(self, text: pa.Scalar) -> list[int]:
        return self.tokenizer.encode(text.as_py(), add_special_tokens=False).ids

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        """Encode chunks. Single pre-tokens skip pre-tokenization, which costs more than merging."""
        tokenize = self.tokenizer.model.tokenize
        is_single = np.asarray(is_single_pretoken(chunks)).tolist()
        ids = (
            (
                [token.id for token in tokenize(byte_level_text)]
                if is_single[i]
                else self._encode_text(chunks[i])
            )
            for i, byte_level_text in enumerate(_to_byte_level_strings(chunks))
        )
        return pa.array(ids, _IDS_TYPE, size=len(chunks))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self.in_chunks:
            return pa.array(map(self._encode_text, texts), _IDS_TYPE)
        if self.chunks.nbytes > _REMEMBERED_BYTES:
            self._forget()
        chunks = split_independent_chunks(texts)
        n_cached = len(self.chunks)
        dict_encoded = pc.dictionary_encode(
            pa.concat_arrays([self.chunks, chunks.flatten()])
        )
        self.chunks = dict_encoded.dictionary
        self.ids = pa.concat_arrays(
            [self.ids, self._encode_chunks(self.chunks[n_cached:])]
        )
        return concat_lists(
            self.ids.take(dict_encoded.indices[n_cached:]), get_list_lengths(chunks)
        )
