"""Test baseline scores against reference SQL and context mixing against probability invariants."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from driftwing.llm import context_mixing as model
from driftwing.llm import queries, sql, word_blocks, word_contexts
from driftwing.llm.lm_scoring import score_texts, spelled
from tests.llm.texts import (
    make_documents,
    in_order,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
    write_corpus,
)
from tests.support import assert_same_table, run_sql

BITS = 12


def tokenize(texts: list[bytes]) -> list[bytes]:
    return [token for text in texts for token in re.findall(rb"[^ ]* |[^ ]+", text)]


def bit_contexts(token: bytes) -> list[str]:
    """Return each byte's context followed by its bits.

    The context is the token prefix, or its last three bytes if the prefix is longer than eight.
    """
    contexts = (token[:i] if i <= 8 else [token[i - 3 : i]] for i in range(len(token)))
    return [f"{context}{byte:08b}" for context, byte in zip(contexts, token)]


def paths_of(*cells: str) -> list[str]:
    """Return the eight prefixes of each cell (a context plus a byte), one ending at each bit."""
    return [cell[: len(cell) - 7 + bit] for cell in cells for bit in range(8)]


class ReferenceModel:
    """Single-node reference model that counts word prefixes in a dictionary, without hashing."""

    def __init__(self, texts: list[bytes]) -> None:
        counts = np.zeros(model.get_table_size(BITS), np.int64)
        model.add_counts(counts, texts, BITS)
        assert counts.sum() == 2 * len(model.ORDERS) * sum(map(len, texts))
        self.table = model.pack_log_odds(counts)
        self.paths = Counter()
        for cell, count in Counter(
            x for word in tokenize(texts) for x in bit_contexts(word)
        ).items():
            self.paths.update(dict.fromkeys(paths_of(cell), count - 1))

    def word_odds(self, token: bytes) -> np.ndarray:
        counts = np.zeros((2, len(token), 8), np.int64)
        for i, path in enumerate(paths_of(*bit_contexts(token))):
            sibling_path = path[:-1] + "10"[int(path[-1])]
            counts[:, i // 8, i % 8] = self.paths[path], self.paths[sibling_path]
        odds = model.quantised_log_odds(*counts)
        first_bit_counts = counts[:, :, 0]
        odds[:, 0] = model.quantised_log_odds(*first_bit_counts, step=2) + (
            first_bit_counts.sum(axis=0) >= 64
        )
        return odds.view(np.int64).ravel()

    def bits(self, *texts: bytes) -> np.ndarray:
        odds = {token: self.word_odds(token) for token in set(tokenize(texts))}
        flat_odds = np.concatenate([odds[token] for token in tokenize(texts)])
        return model.compute_code_lengths(list(texts), flat_odds, self.table, BITS)


@pytest.fixture(scope="module")
def plain() -> ReferenceModel:
    return ReferenceModel(
        [spelled(random_text(seed, 300).encode()) for seed in range(50)]
    )


def test_baseline_matches_reference_sql(spark, corpus, tmp_path):
    docs = pq.read_table(f"{corpus}/documents.parquet")
    held_out = [
        zlib.crc32(b"%d" % doc_id) % 5 == 1 for doc_id in docs["doc_id"].to_pylist()
    ]
    folder = write_corpus(
        tmp_path, documents=docs.append_column("held_out", [held_out])
    )
    expected = run_sql(sql.WORD_FREQUENCY_SCORES, folder)
    actual = queries.language_model_scores(spark, corpus).toArrow()
    assert_same_table(actual.select(expected.column_names), expected)
    assert np.isfinite(actual["score"]).all() and max(actual["score"].to_pylist()) < 0


def test_hashed_word_context_odds_match_exact_counts():
    texts = [
        spelled((text or "")[:30_000].encode()) for _, text in edge_case_rows()
    ] * 3
    reference = ReferenceModel(texts)
    counts = Counter(tokenize(texts)) | Counter([b"unseen "])
    words = pa.array([b"skipped", *counts])[1:]
    cells = word_contexts.count_cells(words, np.array([*counts.values()]))
    actual = word_contexts.group_odds_by_word(
        words, word_contexts.cell_odds(*map(pa.array, cells))
    )
    assert actual.to_pylist() == [
        reference.word_odds(word).tobytes() for word in counts
    ]


@pytest.mark.parametrize("beginning", [b"", b"ba", b"zq", b"bakelimon"])
def test_next_byte_probabilities_sum_to_one(plain, monkeypatch, beginning):
    mix_outputs, original_mix = [], model._mix
    monkeypatch.setattr(
        model,
        "_mix",
        lambda *inputs: mix_outputs.append(original_mix(*inputs)) or mix_outputs[-1],
    )
    prefix = (
        random_text(99, 200).encode()[: 5 * model.STEP_BYTES - 1] + b" " + beginning
    )
    total = 0
    for byte in range(256):
        plain.bits(prefix + bytes([byte]))
        total += np.exp(-mix_outputs[-1][0, len(beginning)])
    assert total == pytest.approx(1, abs=1e-4)


def test_unseen_text_code_length_is_close_to_entropy(plain):
    text = spelled(random_text(99, 5000).encode())
    text_bits, shuffled_bits = plain.bits(
        text, bytes(random.Random(1).sample(text, len(text)))
    )
    entropy = 5000 * (2 + 2.5 * np.log2(10))
    assert entropy * 0.98 < text_bits < entropy * 1.1 and shuffled_bits > 2 * text_bits


@pytest.mark.parametrize("rate", ["_MIXER_RATE", "_MAP_RATE"])
def test_mixer_and_map_each_downweight_inaccurate_predictors(plain, monkeypatch, rate):
    garbled, default_rate = (
        bytes(random.Random(1).choices(random_text(1, 99).encode(), k=6400)),
        vars(model)[rate],
    )
    monkeypatch.setattr(model, "_MIXER_RATE", 0)
    monkeypatch.setattr(model, "_MAP_RATE", 0)
    frozen_bits = plain.bits(garbled)
    monkeypatch.setattr(model, rate, default_rate)
    assert plain.bits(garbled) < 0.95 * frozen_bits


def test_learns_words_when_hash_table_is_saturated(spark):
    rng = random.Random(5)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(20_500)
    ]
    train_words = words[:20_000]
    unseen_words = words[20_000:]
    rows = [(1, " ".join(rng.sample(train_words, 500))), (2, " ".join(unseen_words))]
    docs = make_documents(spark, rows + [(3, " ".join(train_words))] * 8)
    scored = score_texts(docs, F.col("doc_id") == 3, slot_bits=10, block_bytes=2**18)
    bits_per_byte = dict(collect_sorted_rows(scored, "doc_id", "bits_per_byte"))
    assert bits_per_byte[1] < 0.6 * bits_per_byte[2]


@pytest.mark.parametrize("fan_in", [3, word_blocks.FAN_IN])
def test_scores_match_single_node_reference(strained, monkeypatch, fan_in):
    monkeypatch.setattr(word_blocks, "FAN_IN", fan_in)
    rows = [
        (doc_id, spelled((text or "").encode())) for doc_id, text in edge_case_rows()
    ]
    reference = ReferenceModel(
        [text for doc_id, text in rows if doc_id is not None and doc_id > 3]
    )
    docs = make_documents(strained, edge_case_rows(), "score", "counted")
    scored = score_texts(docs, F.col("doc_id") > 3, BITS, block_bytes=60)
    expected = in_order(
        (doc_id, len(text.split()) + 1, *reference.bits(text)) for doc_id, text in rows
    )
    actual = scored.withColumn("bits", F.col("score") / -np.log10(2))
    actual = collect_sorted_rows(actual, "doc_id", "n_tokens", "bits")
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert sorted(row[2] for row in actual) == pytest.approx(
        sorted(row[2] for row in expected), 1e-5
    )


def reference_code_length(train_texts: list[bytes], text: bytes) -> float:
    """Return the code length of `text` in bits, using unhashed counts and per-bit scalar updates."""

    def build_contexts(data: bytes) -> list[list[str]]:
        padded = b"\n" * 5 + data
        word_cells = (x for t in tokenize([data]) for x in bit_contexts(t))
        return [
            [
                *(f"{n}{padded[i + 5 - n : i + 5]}{byte:08b}" for n in (2, 3, 5)),
                next(word_cells),
            ]
            for i, byte in enumerate(data)
        ]

    def compute_log_odds(path: str, step: int) -> float:
        ratio = (counts[path] + 0.3) / (counts[path[:-1] + "10"[int(path[-1])]] + 0.3)
        return step * round(12 * math.log(ratio) / step) / 12

    counts = Counter()
    cells = [row for train_text in train_texts for row in build_contexts(train_text)]
    counts.update(path for row in cells for path in paths_of(*row[:3]))
    for cell, n in Counter(row[3] for row in cells).items():
        counts.update(dict.fromkeys(paths_of(cell), n - 1))
    weights = np.array([model.START_WEIGHTS] * 8)
    gains = np.array([0.0, 1])
    total_bits = 0
    for i, row in enumerate(build_contexts(text)):
        if i % 64 == 0:
            gains = gains.clip([-0.2, 0.25], [1, 1.5])
            step_weights = weights.copy()
            step_gains = gains.copy()
        gate = np.array(
            [1, counts[row[3][:-8] + "0"] + counts[row[3][:-8] + "1"] >= 64]
        )
        for bit, paths in enumerate(zip(*map(paths_of, row))):
            inputs = np.array(
                [*map(compute_log_odds, paths, (1, 1, 1, 1 if bit else 2))]
            )
            clipped_logits = np.clip(
                gate @ step_weights[bit] @ inputs, [-2, -12], [2, 12]
            )
            error = 1 / (1 + math.exp(step_gains @ clipped_logits))
            total_bits -= math.log2(1 - error)
            gains += 0.002 * error * clipped_logits
            weights[bit] += 0.003 * error * np.outer(gate, inputs)
    return total_bits


def test_scores_match_bit_by_bit_reference(spark):
    texts = [random_text(seed, 150, "ba ke li") for seed in range(6)]
    docs = make_documents(spark, list(enumerate(texts)))
    scored = collect_sorted_rows(
        score_texts(docs, F.col("doc_id") < 4, 18), "doc_id", "bits_per_byte"
    )
    normalized = [f"{text} \n".encode() for text in texts]
    expected = [
        reference_code_length(normalized[:4], text) / len(text) for text in normalized
    ]
    assert [bits for _, bits in scored] == pytest.approx(expected, rel=1e-4)


def test_untrained_model_scores_eight_bits_per_byte(spark):
    scored = score_texts(
        make_documents(spark, [(1, "a b"), (2, None)]), F.lit(False), BITS
    ).collect()
    assert [row.bits_per_byte for row in scored] == pytest.approx([8, 8])
    assert {(row.n_known, row.train_tokens, row.base_score) for row in scored} == {
        (0, 0, 0)
    }
