import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import generate_text
from tests.support.compare import assert_rows_equal, select_columns, collect_rows
from wakeline.llm import language, queries, web_pages
from wakeline.llm.language import UNDETERMINED, fit_trigram_model, identify_languages

# The two synthetic languages have only this word in common.
SHARED_WORD = "mmm"
LETTERS_BY_LANGUAGE = {"de": "abcdef", "fr": "uvwxyz"}


def generate_language_text(lang, seed):
    return f"{SHARED_WORD} {generate_text(seed, 30, LETTERS_BY_LANGUAGE[lang])}"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_language_text(lang, seed), lang)
        for lang in LETTERS_BY_LANGUAGE
        for seed in range(50)
    ]
    return fit_trigram_model(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    )


@pytest.fixture(scope="module")
def verdicts(spark, model):
    language_hosts = [
        ("de", "news.one.example"),
        ("fr", "news.two.example"),
        ("de", "site.de"),
        ("fr", "site.fr"),
    ]
    background_rows = [
        ("", generate_language_text(lang, seed), lang, host)
        for lang, host in language_hosts
        for seed in range(30)
    ]
    cases = [
        *((f"markup {lang}", SHARED_WORD, lang, None) for lang in LETTERS_BY_LANGUAGE),
        ("host de", SHARED_WORD, None, "news.one.example"),
        ("host fr", SHARED_WORD, None, "news.two.example"),
        ("domain de", SHARED_WORD, None, "shop.one.example"),
        ("domain fr", SHARED_WORD, None, "shop.two.example"),
        ("suffix de", SHARED_WORD, None, "unseen.at"),
        ("suffix fr", SHARED_WORD, None, "unseen.fr"),
        ("outweighed de", generate_language_text("de", 99), "fr", "site.fr"),
        ("misdeclared fr", generate_language_text("fr", 99), "xx", None),
        (f"foreign {UNDETERMINED}", "это совсем другой язык", "de", "site.de"),
        (f"digits {UNDETERMINED}", "12 + 34", "de", "site.de"),
        ("alone", SHARED_WORD, None, None),
    ]
    texts_df = spark.createDataFrame(
        background_rows + cases, "key string, text string, declared string, host string"
    )
    return {
        row["key"]: row
        for row in collect_rows(identify_languages(texts_df, model))
        if row["key"]
    }


def test_uses_all_signals_and_prioritizes_unambiguous_text(verdicts):
    predictions = {key: row for key, row in verdicts.items() if key != "alone"}
    assert {key: row["language"] for key, row in predictions.items()} == {
        key: key.split()[1] for key in predictions
    }
    assert all(
        row["confidence"] > 0.8
        for key, row in predictions.items()
        if not key.startswith("digits")
    )


def test_ambiguous_text_without_metadata_has_low_confidence(verdicts):
    assert verdicts["alone"]["confidence"] == pytest.approx(0.5, abs=0.05)


def test_held_out_accuracy(spark, sample):
    docs = sample.read(spark)
    model = fit_trigram_model(docs.where("doc_id < 500"), examples_per_language=100)
    held_out_df = language.extract_document_features(
        docs.where("doc_id >= 500"), F.col("lang")
    )
    rows = collect_rows(identify_languages(held_out_df, model))
    assert sum(row["key"] == row["language"] for row in rows) / len(rows) >= 0.99


def test_labels_every_document_and_page(spark, corpus):
    rows = collect_rows(queries.languages(spark, corpus.path))
    expected = (
        select_columns(row, "doc_id", "page_id")
        for row in [*corpus.documents, *corpus.rows("pages")]
    )
    assert_rows_equal(
        (select_columns(row, "doc_id", "page_id") for row in rows), expected
    )
    assert all(
        0 <= row["confidence"] <= 1 and row["language"] and row["kept"] is not None
        for row in rows
    )


def test_filter_keeps_only_requested_languages(spark, model):
    texts = [
        generate_language_text("de", 1),
        generate_language_text("fr", 1),
        None,
        "",
        "42",
        "это совсем другой язык",
    ]
    docs = spark.createDataFrame(
        [(7, text, None) for text in texts], "doc_id bigint, text string, source string"
    )
    assert {row.text for row in language.keep_languages(docs, model).collect()} == set(
        texts[:2]
    )
    assert [
        row.text for row in language.keep_languages(docs, model, ["fr"]).collect()
    ] == [texts[1]]


def test_filter_keeps_all_rows_without_training_labels(spark, odd):
    docs = odd.read(spark).withColumn("lang", F.lit(None).cast("string"))
    assert_rows_equal(language.keep_languages(docs, fit_trigram_model(docs)), docs)


def test_fit_rejects_too_many_languages(spark, sample):
    with pytest.raises(ValueError, match="more than 3"):
        fit_trigram_model(sample.read(spark), max_languages=3)


def test_extracts_url_and_html_features(spark):
    pages = [
        (
            "https://me@WWW.Shop.co.uk.:80/a@b",
            "<HTML xml:lang='de-AT'><script>a<b</script><p>Ja&amp;<!-- x -->nein",
        ),
        (
            "a.b.example.com?x=y.z",
            '<meta content="fr" http-equiv="Content-Language"><nav>menu</nav>oui<style>',
        ),
        ("localhost", '<html lang="klingon">'),
    ]
    host = web_pages.extract_host(F.col("url"))
    html = F.col("html")
    features_df = spark.createDataFrame(pages, "url string, html string").select(
        *(host, web_pages.extract_domain(host), web_pages.extract_tld(host)),
        *(
            web_pages.extract_declared_language(html),
            web_pages.extract_visible_text(html),
        ),
    )
    assert [(*row[:4], row[4].split()) for row in features_df.collect()] == [
        ("www.shop.co.uk", "shop.co.uk", "uk", "de", ["Ja", "nein"]),
        ("a.b.example.com", "example.com", "com", "fr", ["oui"]),
        ("localhost", "localhost", None, None, []),
    ]
