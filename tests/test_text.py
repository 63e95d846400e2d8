"""Test text operators against pure-Python references on thousands of noisy synthetic texts."""

import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
import regex

from starsift import schemas
from starsift.functions import text
from starsift.functions.arrays import tally
from starsift.functions.sentiment import sentiment_label
from starsift.operators.dictionary import (
    build_lemma_dictionary,
    build_sentiment_dictionary,
)
from starsift.operators.enrichment import dictionary_enricher, lemmatize
from tests.odd_tables import EDGE_CASE_TEXTS
from tests.rows import evaluate, collect_sorted

LEMMAS = {
    "niños": "niño",
    "fui": "ir",
    "estaba": "que",
    "niño": "criatura",
    "las": "ellas",
}
STOPWORDS = ("que", "las", "no")
VALENCES = {
    "bueno": "1.9",
    "malo": "-2.5",
    "bien": "1.0",
    ":)": "2.0",
    "ok": "0.9",
    "no": "-1.2",
}
BOOSTS = {"muy": "0.293", "poco": "-0.293", "bien": "0.293"}
NEGATIONS = ("no", "jamás")

_WORDS = [
    *LEMMAS,
    *STOPWORDS,
    *VALENCES,
    *BOOSTS,
    *NEGATIONS,
    "pero",
    "http",
    "m²",
    "a_b",
    "42",
]
_SYMBOLS = [*"@#!?¡¿.,()$_😀", "\N{COMBINING ACUTE ACCENT}", "\x1c", "...", ""]


def make_noisy_texts(count: int) -> list[str | None]:
    rng = random.Random(7)

    def make_noisy_token() -> str:
        word = rng.choice(_WORDS)
        cased_word = rng.choice([word, word, word.upper(), word.title()])
        prefix, suffix = (
            rng.choice(_SYMBOLS) if rng.random() < 0.25 else "" for _ in "ab"
        )
        return (
            prefix
            + cased_word
            + suffix
            + rng.choice([*" " * 60, *text.WHITE_SPACE, "  ", ""])
        )

    synthetic_texts = [
        "".join(make_noisy_token() for _ in range(rng.randrange(12)))
        for _ in range(count)
    ]
    return [*EDGE_CASE_TEXTS, *synthetic_texts]


def reference_strip_noise(review: str | None) -> str:
    word_chars, review = r"\p{L}\p{N}_", review or ""
    for pattern in (
        r"http\S+",
        f"@[{word_chars}]+",
        f"#[{word_chars}]+",
        rf"[^{word_chars}\s!?.,]",
        r"\s{2,}",
    ):
        review = regex.sub(pattern, " ", review)
    return regex.sub(r"\A\s+|\s+\Z", "", review)


def reference_lemmas(review: str | None) -> str | None:
    forms = [
        form.lower()
        for form in regex.findall(r"[\p{L}\p{N}_]+", reference_strip_noise(review))
    ]
    lemmas = [LEMMAS.get(form, form) for form in forms if form not in STOPWORDS]
    return " ".join(lemma for lemma in lemmas if len(lemma) >= 3) or None


def reference_score(review: str | None) -> Decimal:
    raw_tokens = regex.findall(r"\S+", review or "")
    stripped_tokens = [regex.sub(r"\A\p{P}+|\p{P}+\Z", "", raw) for raw in raw_tokens]
    tokens = [
        stripped if len(stripped) >= 3 else raw
        for raw, stripped in zip(raw_tokens, stripped_tokens)
    ]
    terms = [token.lower() for token in tokens]
    contrast_index = terms.index("pero") if "pero" in terms else None
    total = Decimal(0)
    for index, term in enumerate(terms):
        if term not in VALENCES or term in BOOSTS:
            continue
        preceding_terms = terms[max(index - 3, 0) : index][::-1]
        has_caps_emphasis = tokens[index].isupper() and not all(
            map(str.isupper, tokens)
        )
        boost = Decimal("0.733") * has_caps_emphasis
        for preceding_term, weight in zip(preceding_terms, ("1", "0.95", "0.9")):
            boost += Decimal(BOOSTS.get(preceding_term, 0)) * Decimal(weight)
        valence = Decimal(VALENCES[term])
        valence += boost if valence > 0 else -boost
        if set(preceding_terms) & set(NEGATIONS):
            valence *= Decimal("-0.74")
        if contrast_index is not None:
            valence *= Decimal("0.5" if index < contrast_index else "1.5")
        total += valence
    if not total:
        return Decimal(0)
    question_boost = {0: 0, 1: 0, 2: 0.36, 3: 0.54}.get(review.count("?"), 0.96)
    magnitude = abs(float(total)) + 0.292 * min(review.count("!"), 4) + question_boost
    score = math.copysign(magnitude / math.sqrt(magnitude * magnitude + 15), total)
    return Decimal(score).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_strip_noise_matches_sequential_reference_rules(spark):
    texts = make_noisy_texts(5_000)
    assert evaluate(spark, text.strip_noise, texts) == [
        reference_strip_noise(t) for t in texts
    ]
    assert reference_strip_noise("@José #año http://x.example ¡ok! (a)") == "ok! a"


def test_whitespace_matches_unicode_definition():
    all_chars = "".join(map(chr, range(0x110000)))
    assert sorted(text.WHITE_SPACE) == regex.findall(r"\p{White_Space}", all_chars)


@pytest.mark.parametrize("tables", ["constant", "broadcast", "joined"])
def test_lemmas_and_scores_match_reference(spark, request, monkeypatch, tables):
    if tables == "broadcast":
        monkeypatch.setattr("starsift.operators.terms.MAX_INLINE_TERMS", 0)
    elif tables == "joined":
        request.getfixturevalue("as_if_large")
    modifiers = [(term, "booster", Decimal(delta)) for term, delta in BOOSTS.items()]
    modifiers += [(term, "negation", Decimal(0)) for term in NEGATIONS]
    lemma_dictionary = build_lemma_dictionary(
        spark.createDataFrame(LEMMAS.items(), schemas.LEMMAS),
        spark.createDataFrame(zip(STOPWORDS), schemas.STOPWORDS),
    )
    sentiment_dictionary = build_sentiment_dictionary(
        spark.createDataFrame(
            zip(VALENCES, map(Decimal, VALENCES.values())), schemas.LEXICON
        ),
        spark.createDataFrame(modifiers, schemas.MODIFIERS),
    )
    rows = list(enumerate(make_noisy_texts(5_000)))
    reviews_df = spark.createDataFrame(rows, "key long, text string")

    enriched_df = dictionary_enricher(lemma_dictionary, sentiment_dictionary)(
        reviews_df, "text", "key"
    )

    expected = [
        (key, review, reference_lemmas(review), reference_score(review))
        for key, review in rows
    ]
    assert (
        collect_sorted(
            enriched_df, "key", "text", "comentario_procesado", "sentimiento_score"
        )
        == expected
    )


def test_large_dictionary_lookup_avoids_shuffle(spark):
    lemmas_df = spark.range(500_000).selectExpr(
        "'forma' || id AS form", "'lema' || id % 9 AS lemma"
    )
    dictionary = build_lemma_dictionary(
        lemmas_df, spark.createDataFrame([("forma7",)], schemas.STOPWORDS)
    )
    reviews_df = spark.range(0, 500_001, 250).selectExpr(
        "id", "'Forma' || id || ' forma7 otra' text"
    )

    enriched_df = lemmatize(reviews_df, dictionary, "text", "id")

    expected = [(n, f"lema{n % 9} otra") for n in range(0, 500_000, 250)]
    unmatched_row = 500_000, "forma500000 otra"
    assert collect_sorted(enriched_df, "id", "comentario_procesado") == [
        *expected,
        unmatched_row,
    ]
    assert "Exchange" not in enriched_df._jdf.queryExecution().executedPlan().toString()


def test_dictionary_over_broadcast_byte_limit_falls_back_to_join(spark, monkeypatch):
    monkeypatch.setattr("starsift.operators.terms.MAX_BROADCAST_BYTES", 10_000)
    oversized_term = "x" * 10_000
    lemmas_df = spark.createDataFrame([(oversized_term, "equis")], schemas.LEMMAS)
    dictionary = build_lemma_dictionary(
        lemmas_df, spark.createDataFrame([], schemas.STOPWORDS)
    )
    reviews_df = spark.createDataFrame(
        [(1, f"una {oversized_term}")], "key long, text string"
    )
    enriched_df = lemmatize(reviews_df, dictionary, "text", "key")
    assert collect_sorted(enriched_df, "comentario_procesado") == [("una equis",)]
    assert enriched_df.inputFiles()


def test_sentiment_label_thresholds_are_inclusive(spark):
    scores = [*map(Decimal, ("0.05", "0.0499", "-0.0499", "-0.05")), None]
    labels = evaluate(spark, sentiment_label, scores, "decimal(6,4)")
    assert labels == ["POS", "NEU", "NEU", "NEG", None]


@pytest.mark.parametrize("unit", ["!", " ", "a", "a.", "@", "http"])
def test_long_repetitive_text_is_processed_in_linear_time(spark, unit):
    long_texts = [f"x {unit * 1_000_000}y"]
    assert len(evaluate(spark, text.sentiment_tokens, long_texts)[0]) == 2
    assert evaluate(spark, text.strip_noise, long_texts) == [
        reference_strip_noise(long_texts[0])
    ]


def test_tally_counts_each_element(spark):
    element_counts = evaluate(
        spark, tally, [[2, None, 1, 2, 2], [], None], "array<int>"
    )
    assert element_counts == [[(1, 1), (2, 3)], [], None]
