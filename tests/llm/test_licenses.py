import re

from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, generate_text
from tests.support.compare import assert_rows_equal, select_columns, collect_rows
from wakeline.llm import queries
from wakeline.llm.licenses import NOTICES, NoticeFinder, scan_licenses

FINDER = NoticeFinder(NOTICES, 10)
EXACT_COLUMNS = (
    "doc_id",
    "n_words",
    "n_base",
    "first_word",
    "last_word",
    "base_labels",
)


def expected_exact_notices(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )
    matches = [
        (pos, NOTICES[phrase])
        for phrase in queries.BASE_PHRASES
        for pos in range(len(words))
        if words[pos : pos + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [pos for pos, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    values = (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )
    return dict(zip(EXACT_COLUMNS, values, strict=True))


def test_license_notices(spark, corpus):
    rows = collect_rows(queries.license_notices(spark, corpus.path))
    assert_rows_equal(
        (select_columns(row, *EXACT_COLUMNS) for row in rows),
        (expected_exact_notices(*row) for row in corpus.texts),
    )
    for row in rows:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0.9 <= row["score"] <= 1 if row["labels"] else row["score"] == 0


def test_fuzzy_match_reports_span_and_edit_distance(spark):
    text = "Größe 😀: the GNU  Genral Public\nLicence, v3."
    [row] = collect_rows(scan_licenses(documents(spark, [text])))
    [match] = row["matches"]
    assert (match["label"], match["word"], match["edits"]) == ("gpl", 3, 2)
    assert text[match["start"] : match["end"]] == "GNU  Genral Public\nLicence"


@given(st.sampled_from(sorted(NOTICES)), st.data())
def test_finds_all_notices_within_max_edit_distance(phrase, data):
    edited_phrase = phrase
    for _ in range(len(phrase) // 10):
        pos = data.draw(st.integers(0, len(edited_phrase)))
        n_deleted = data.draw(st.integers(0, 1))
        edited_phrase = (
            edited_phrase[:pos]
            + data.draw(st.sampled_from(["", "x", "é", " "]))
            + edited_phrase[pos + n_deleted :]
        )
    _, matches = FINDER.scan(
        data.draw(st.sampled_from(["{}", "see {} here", "{0}, {0}"])).format(
            edited_phrase
        )
    )
    assert phrase in [match[1] for match in matches]


@given(
    st.lists(
        st.sampled_from(
            ["mit", "license", "licence", "cc", "by", "apache", "a", "-", "t"]
        ),
        max_size=12,
    )
)
def test_fuzzy_matches_do_not_replace_exact_matches(words):
    _, matches = FINDER.scan(" ".join(words))
    assert (
        sum(edits == 0 for *_, edits, _ in matches)
        == expected_exact_notices(0, " ".join(words))["n_base"]
    )


def test_no_false_positives_in_ordinary_text():
    assert (
        FINDER.scan(
            generate_text(1, 20_000) + " submit license, a general public, acc by"
        )[1]
        == []
    )
