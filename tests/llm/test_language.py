"""Test language identification accuracy on held-out documents and its rejection rules."""

import pytest
import zstandard

from driftwing.llm import queries
from driftwing.llm.language import (
    LanguageDictionaries,
    fit_dictionaries,
    identify_language,
)
from tests.llm.texts import (
    make_documents,
    edge_case_rows,
    random_text,
    collect_sorted_rows,
    shared_table,
)
from tests.support import data_dir

OTHER_LANGUAGE_SYLLABLES = "schä zü pfei dro xyl qua öng"


def test_held_out_documents_are_identified_and_accepted(spark):
    predictions = queries.language_predictions(spark, data_dir("sf0.01")).toPandas()
    held_out = predictions[predictions.held_out].merge(
        shared_table("documents").to_pandas()
    )
    assert (
        len(predictions) == len(shared_table("documents"))
        and predictions.score.between(0, 1).all()
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
    assert held_out.rejected.mean() < 0.03


def test_uses_full_text_and_marks_texts_without_letters_undetermined(spark):
    training = [(n, random_text(n, 200), "aa") for n in range(20)] + [
        (1, None, "cc"),
        (2, "no", None),
    ]
    training += [
        (n, random_text(n, 200, OTHER_LANGUAGE_SYLLABLES), "bb") for n in range(20)
    ]
    dictionaries = fit_dictionaries(make_documents(spark, training * 2, "draw", "turn"))
    mixed_language_row = (
        50,
        f"{random_text(50, 2000)} {random_text(50, 9000, OTHER_LANGUAGE_SYLLABLES)}",
        "aa",
    )
    docs = make_documents(
        spark, [*edge_case_rows(), mixed_language_row], "score", "rejected"
    )
    predictions = identify_language(docs, dictionaries).collect()
    assert (
        dictionaries.languages == ["aa", "bb"]
        and len(predictions) == len(edge_case_rows()) + 1
    )
    undetermined = [row for row in predictions if row.lang_pred == "und"]
    assert {row.text for row in undetermined} == {
        None,
        "",
        " \t\r\n\v\f",
        "1234 !!! ###",
    }
    assert all(row.rejected and row.score == 0 for row in undetermined)
    accepted = {row.doc_id: row.lang_pred for row in predictions if not row.rejected}
    assert (accepted[12], accepted[50]) == ("aa", "bb") and 7 not in accepted


def reference_compressed_size(text: bytes, sample: bytes) -> int:
    options = {"source_size": 1024, "dict_size": len(sample), "min_match": 4}
    settings = zstandard.ZstdCompressionParameters.from_level(5, **options)
    dictionary = zstandard.ZstdCompressionDict(sample, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    compressor = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=settings
    )
    return sum(
        len(compressor.compress(text[i : i + 1024])) for i in range(0, len(text), 1024)
    )


def test_predictions_match_reference_compression(spark):
    samples = {
        "aa": random_text(1, 3000).encode(),
        "bb": random_text(1, 3000, OTHER_LANGUAGE_SYLLABLES).encode(),
    }
    texts = [
        f"{random_text(n, 20 * n + 1)} {random_text(n, 200, OTHER_LANGUAGE_SYLLABLES)}"
        for n in range(2, 40)
    ]
    docs = make_documents(
        spark, [(n, f"{text.upper()}!") for n, text in enumerate(texts)]
    )
    for row in identify_language(
        docs, LanguageDictionaries([*samples], [*samples.values()])
    ).collect():
        normalized = f"{texts[row.doc_id]} ".encode()
        (best_size, best_lang), (second_size, _) = sorted(
            (reference_compressed_size(normalized, samples[x]), x) for x in samples
        )
        margin = max(
            1
            - best_size / min(second_size, reference_compressed_size(normalized, b"")),
            0,
        )
        assert (row.lang_pred, row.rejected) == (best_lang, margin < 0.02)
        assert (row.margin, row.score) == pytest.approx(
            (margin, 1 / (1 + 2 ** (best_size - second_size)))
        )


def test_tie_predicts_first_language_and_is_rejected(spark):
    identical_dictionaries = LanguageDictionaries(
        ["aa", "bb"], [random_text(1, 900).encode()] * 2
    )
    predictions = identify_language(
        make_documents(spark, [(1, random_text(2, 90))]), identical_dictionaries
    )
    assert collect_sorted_rows(
        predictions, "lang_pred", "score", "margin", "rejected"
    ) == [("aa", 0.5, 0, True)]


def test_no_languages_returns_undetermined_and_too_many_raises(spark):
    docs = make_documents(spark, [(1, "some words")])
    assert collect_sorted_rows(
        identify_language(docs, fit_dictionaries(docs)), "lang_pred"
    ) == [("und",)]
    with pytest.raises(ValueError, match="max_languages"):
        fit_dictionaries(
            make_documents(spark, [(1, "a", "aa"), (2, "b", "bb")]), max_languages=1
        )
