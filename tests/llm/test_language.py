import unicodedata
from collections import Counter
from zlib import crc32

import pytest

from stayledger.llm.language import identify_language, learn_profiles
from stayledger.llm.queries import predicted_languages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents,
    with_conflicting_columns,
)

EXAMPLES = [
    ("en", "The quick brown fox jumps over the lazy dog, and then the other one."),
    ("de", "Der schnelle braune Fuchs springt über den faulen Hund und die Straße."),
    ("de", "Zwölf Boxkämpfer jagen Viktor quer über den großen Deich."),
    ("de", "Zwölf Boxkämpfer jagen Viktor quer über den großen Deich."),
    ("hi", "यह एक छोटा वाक्य है जो हिन्दी में लिखा है"),
    ("ja", "これは日本語の短い文です。"),
    (None, "unlabelled text"),
    ("xx", None),
    ("yy", "12345"),
]


def build_ngram_profile(texts: list[str], size: int) -> list[str]:
    counts = Counter()
    for text in texts:
        letters = "".join(
            char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
            for char in text
        )
        for word in letters.split():
            padded = f" {word} "
            counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            )
    return sorted(counts.keys() - {" "}, key=lambda ngram: (-counts[ngram], ngram))[
        :size
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_profiles(
        spark.createDataFrame(EXAMPLES, "lang string, text string"), size=80
    )


def test_profiles_match_reference_ngram_counts(profiles):
    assert profiles == {
        name: build_ngram_profile([text for lang, text in EXAMPLES if lang == name], 80)
        for name in ("de", "en", "hi", "ja")
    }


def test_scores_match_reference_out_of_place_distance(spark, profiles):
    texts = [
        "the other dog",
        "ÜBER den Deich!",
        "हिन्दी वाक्य",
        EDGE_CASE_TEXTS[-1],
        "fox " * 10 + "der Hund " * 100_000,
    ]
    predictions = collect_by_doc_id(
        identify_language(make_documents(spark, texts), profiles, size=20),
        "lang_pred",
        "score",
    )
    for doc_id, text in enumerate(texts):
        ngrams = build_ngram_profile([text], 20)
        distance, lang = min(
            (
                sum(
                    abs(profile.index(ngram) - rank) if ngram in profile else 80
                    for rank, ngram in enumerate(ngrams)
                ),
                lang,
            )
            for lang, profile in profiles.items()
        )
        assert predictions[doc_id] == (
            lang,
            pytest.approx(1 - distance / (80 * len(ngrams))),
        )
    assert predictions[4][0] == "de"


def test_handles_edge_case_rows(spark, profiles):
    texts = [None, "", " \n", "12 + 34 😀", "́", "Ωμέγα 𐌰", "the dog", "the dog"]
    docs = with_conflicting_columns(
        make_documents(spark, texts, [None, 1, 2, 3, 4, 5, 6, 6]), "score", "Lang_Pred"
    )
    predictions = (
        identify_language(docs, profiles).selectExpr("lang_pred", "score > 0").collect()
    )
    assert predictions == [("und", False)] * 5 + [("de", False)] + [("en", True)] * 2


def test_handles_empty_inputs(spark, profiles):
    assert learn_profiles(make_documents(spark, [])) == {}
    assert collect_by_doc_id(
        identify_language(make_documents(spark, ["text"]), {}), "lang_pred", "score"
    ) == {0: ("und", 0)}
    assert identify_language(make_documents(spark, []), profiles).collect() == []


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    expected = {
        doc_id: lang
        for doc_id, lang in collect_by_doc_id(docs, "lang").items()
        if crc32(str(doc_id).encode()) % 3 == 1
    }
    masked_docs = docs.selectExpr(
        "doc_id", "text", f"if(doc_id IN {tuple(expected)}, 'hidden', lang) AS lang"
    )
    masked_docs.write.parquet(str(tmp_path / "documents.parquet"))
    predictions = collect_by_doc_id(
        predicted_languages(spark, str(tmp_path)).where(
            "held_out AND score BETWEEN 0 AND 1"
        ),
        "lang_pred",
    )
    assert predictions.keys() == expected.keys()
    assert sum(
        predictions[doc_id] == lang for doc_id, lang in expected.items()
    ) >= 0.99 * len(expected)
