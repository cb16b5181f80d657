"""BPE encoding and decoding for vocabularies with an end-of-word suffix.

The tokenizer applies NFC normalization, lowercases the text, splits it into words and drops the
whitespace. Each word's bytes, with the suffix on the last one, are then merged by `merge_queue`.
Decoding concatenates the token strings.

Encoding runs within each partition and needs no shuffle. Each task encodes a word once and keeps
the result in a size-limited cache.
"""

import json
import re
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from driftwing.llm.arrays import (
    concat_lists,
    filter_list_values,
    get_list_lengths,
    build_list_array,
    split_on_whitespace,
)
from driftwing.llm.corpus import MIB, Annotator, annotate, repartition_if_small
from driftwing.llm.merge_queue import MergeRules
from driftwing.operators.columns import derive

# Limit the vocabulary size because it is broadcast to every task.
MAX_VOCABULARY = 2**20
# The word pattern, normalizers and pre-tokenizers declared by public end-of-word BPE tokenizers.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

_REMEMBERED_BYTES = 24 * MIB
_IDS = pa.list_(pa.int32())
_WORDS = pa.list_(pa.string())


class Vocabulary(NamedTuple):
    """Token strings indexed by id, merge rules, and the ids of non-final and word-final bytes."""

    tokens: list[str]
    merges: np.ndarray
    inner_bytes: list[int]
    final_bytes: list[int]
    word_end: str
    special: dict[str, int]


def _bytes_to_unicode() -> list[str]:
    """Map visible Latin-1 bytes to themselves and all other bytes to code points from 256 up."""
    unprintable = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [
        chr(256 + unprintable.index(byte) if byte in unprintable else byte)
        for byte in range(256)
    ]


def _is_supported(config: dict) -> bool:
    model = config["model"]
    flags = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        (config["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == _SPLITTERS
        and model["type"] == "BPE"
        and bool(model["end_of_word_suffix"])
        and not any(
            map(model.get, ("dropout", "continuing_subword_prefix", "ignore_merges"))
        )
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
        and len(model["vocab"]) <= MAX_VOCABULARY
    )


def read_vocabulary(path: str, special_tokens: bool = True) -> Vocabulary:
    """Load a vocabulary from a tokenizer JSON file, ignoring its truncation and padding settings.

    Special tokens are recognized in the input text unless `special_tokens` is False.
    Raises ValueError for unsupported tokenizer types.
    """
    config = json.loads(Path(path).read_text(encoding="utf-8"))
    if not _is_supported(config):
        raise ValueError(f"{path} is not a lower-casing BPE tokenizer with word ends")
    model = config["model"]
    special = {token["content"]: token["id"] for token in config["added_tokens"]}
    ids = model["vocab"] | special
    word_end = model["end_of_word_suffix"]
    if sorted(ids.values()) != list(range(len(ids))):
        raise ValueError(f"The ids of {path} do not count from 0 without gaps")
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    return Vocabulary(
        tokens=sorted(ids, key=ids.get),
        merges=np.array([(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32),
        inner_bytes=[ids[byte] for byte in _bytes_to_unicode()],
        final_bytes=[ids[byte + word_end] for byte in _bytes_to_unicode()],
        word_end=word_end,
        special=special if special_tokens else {},
    )


class WordSplitter:
    """Splits chunks that contain no ASCII whitespace into lowercase words and special tokens.

    Normalization and splitting never cross ASCII whitespace, so chunks are independent.
    """

    def __init__(self, special: dict[str, int]) -> None:
        escaped_tokens = map(re.escape, sorted(special, key=len, reverse=True))
        self.special = re.compile(f"({'|'.join(escaped_tokens) or '(?!)'})")
        self.latin_words = regex.compile(WORD_PATTERN).findall
        self.normalizer = normalizers.Sequence(
            [normalizers.NFC(), normalizers.Lowercase()]
        )
        self.splitter = pre_tokenizers.Split(
            Regex(WORD_PATTERN), "removed", invert=True
        )

    def _ordinary(self, text: str) -> list[str]:
        if max(text, default="") <= "ÿ":
            return self.latin_words(text.lower())
        # Unicode versions differ beyond Latin-1, so use the tokenizer's own Unicode tables.
        pre_tokens = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(text))
        return [word for word, _ in pre_tokens]

    def _words(self, chunk: str) -> list[str]:
        first, *rest = self.special.split(chunk)
        words = self._ordinary(first)
        for token, text in zip(rest[::2], rest[1::2]):
            words += [token, *self._ordinary(text)]
        return words

    def split(self, chunks: pa.Array) -> pa.ListArray:
        """Split each chunk into words. Most chunks are a single word and only need lowercasing."""
        is_word = np.asarray(pc.match_substring_regex(chunks, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"))
        single_words = build_list_array(
            pc.utf8_lower(chunks.filter(is_word)), np.ones(is_word.sum(), np.int32)
        )
        split_words = pa.array(
            map(self._words, np.asarray(chunks.filter(~is_word))), _WORDS
        )
        indices = (
            np.where(
                is_word, np.cumsum(is_word), len(single_words) + np.cumsum(~is_word)
            )
            - 1
        )
        return pa.concat_arrays([single_words, split_words]).take(indices)


class Encoder:
    """Per-task encoder that caches the token ids of recently seen words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.splitter = WordSplitter(vocabulary.special)
        self.rules = MergeRules(vocabulary.merges.tolist())
        self._forget()

    def _forget(self) -> None:
        special = self.vocabulary.special
        self.words = pa.array(list(special), pa.string())
        self.ids = pa.array([[token_id] for token_id in special.values()], _IDS)

    def _merged(self, words: pa.Array) -> pa.ListArray:
        get_inner_id = self.vocabulary.inner_bytes.__getitem__
        final_ids = self.vocabulary.final_bytes
        byte_ids = (
            (*map(get_inner_id, x[:-1]), final_ids[x[-1]])
            for x in np.asarray(words.cast(pa.binary()))
        )
        return pa.array(map(self.rules.apply, byte_ids), _IDS, size=len(words))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self.words.nbytes + self.ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        chunks = split_on_whitespace(texts)
        n_cached = len(self.words)
        encoded_chunks = pc.dictionary_encode(chunks.flatten())
        words = self.splitter.split(encoded_chunks.dictionary)
        encoded_words = pc.dictionary_encode(
            pa.concat_arrays([self.words, words.flatten()])
        )
        self.words = encoded_words.dictionary
        self.ids = pa.concat_arrays([self.ids, self._merged(self.words[n_cached:])])
        ids_by_chunk = concat_lists(
            self.ids.take(encoded_words.indices[n_cached:]), get_list_lengths(words)
        )
        return concat_lists(
            ids_by_chunk.take(encoded_chunks.indices), get_list_lengths(chunks)
        )


class Decoder:
    """Decodes ids to space-separated token strings, or to readable text if `as_words` is set."""

    def __init__(self, vocabulary: Vocabulary, as_words: bool) -> None:
        self.as_words = as_words
        self.strings = pa.array(vocabulary.tokens, pa.binary())
        if as_words:
            to_byte = {ord(char): byte for byte, char in enumerate(_bytes_to_unicode())}
            terminated = (
                f"{x} " if x in vocabulary.special else x for x in vocabulary.tokens
            )
            spaced = (token.replace(vocabulary.word_end, " ") for token in terminated)
            self.strings = pa.array(
                [x.translate(to_byte).encode("latin-1") for x in spaced]
            )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list to bytes. Treat null lists as empty and skip null or unknown ids."""
        ids = ids.fill_null(pa.scalar([], ids.type))
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_valid = (flat_ids >= 0) & (flat_ids < len(self.strings))
        ids = ids if is_valid.all() else filter_list_values(ids, pa.array(is_valid))
        tokens = build_list_array(
            self.strings.take(ids.flatten()), get_list_lengths(ids)
        )
        return pc.binary_join(tokens, b"" if self.as_words else b" ")


def _as_text(rows: DataFrame, as_words: bool) -> DataFrame:
    """Cast `decoded` to a string, replacing invalid UTF-8 (encoder output is always valid)."""
    text_expr = (
        "rtrim(make_valid_utf8(string(decoded)))" if as_words else "string(decoded)"
    )
    return derive(rows, decoded=text_expr)


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with the token ids of each text, without adding start or end tokens.

    Null, empty and blank texts produce no tokens. Texts and words are never truncated. Rows are
    encoded independently, so duplicate rows get the same ids and an empty DataFrame stays empty.
    An existing `ids` column is replaced.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def create_annotator() -> Annotator:
        encoder = Encoder(Vocabulary(*broadcast_vocab.value))
        return lambda texts: {"ids": encoder.encode(texts)}

    return annotate(repartition_if_small(docs), create_annotator, "ids ARRAY<INT>")


def decode(
    rows: DataFrame, vocabulary: Vocabulary, as_words: bool = False
) -> DataFrame:
    """Add a `decoded` column with the space-separated tokens of `ids`, e.g. `un happy</w> .</w>`.

    With `as_words`, the output is readable text, e.g. `unhappy .`; the original case and spacing
    are lost during encoding. Special tokens are preserved. Null or unknown ids are skipped, and a
    null or empty list produces an empty string. An existing `decoded` column is replaced.
    """
    broadcast_vocab = rows.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(
            Decoder(Vocabulary(*broadcast_vocab.value), as_words).decode, batches
        )

    return _as_text(
        derive(rows, decoded=F.arrow_udf(decode_batches, "BINARY")("ids")), as_words
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, as_words: bool = False
) -> DataFrame:
    """Apply `encode` and then `decode`, using one Python worker per task instead of two."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def create_annotator() -> Annotator:
        local_vocab = Vocabulary(*broadcast_vocab.value)
        encoder = Encoder(local_vocab)
        decoder = Decoder(local_vocab, as_words)

        def encode_and_decode(texts: pa.Array) -> dict:
            ids = encoder.encode(texts)
            return {"ids": ids, "decoded": decoder.decode(ids)}

        return encode_and_decode

    return _as_text(
        annotate(
            repartition_if_small(docs),
            create_annotator,
            "ids ARRAY<INT>, decoded BINARY",
        ),
        as_words,
    )
