"""Test Merkle roots against a pure-Python reference, and edit detection against known edit positions."""

import hashlib
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from spendcast.llm.fingerprints import (
    compare_fingerprints,
    fingerprint,
    locate_edits,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    random_words,
    with_conflicting_columns,
)

VERSION_COLUMNS = {
    "doc_id": pa.int64(),
    "old_text": pa.string(),
    "new_text": pa.string(),
}
PARAGRAPHS = [
    f"{' '.join(random_words(seed, 5))}. Then 😀 {seed}!\n" for seed in range(300)
]
LONG_TEXT = "".join(PARAGRAPHS)


def reference_leaves(paragraph):
    leaves = []
    for sentence in re.findall(
        r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*", paragraph, re.ASCII
    ):
        is_long = len(sentence.encode()) > 256
        leaves.append("")
        for token in re.findall(
            r"[\u2E80-\uD7FF]\s*|[^\s\u2E80-\uD7FF]{1,32}\s*|\s+", sentence, re.ASCII
        ):
            leaves[-1] += token
            if zlib.crc32(token.encode()) % 8 == 0 and is_long:
                leaves.append("")
    return list(filter(None, leaves))


def reference_similarity(left, right):
    left_leaves, right_leaves = (
        Counter(
            leaf
            for paragraph in re.findall(r"[^\n]+\n*|\n+", text)
            for leaf in reference_leaves(paragraph)
        )
        for text in (left, right)
    )
    shared_chars = sum(map(len, (left_leaves & right_leaves).elements()))
    return (
        1 if left == right else shared_chars / (len(left) + len(right) - shared_chars)
    )


def reference_merkle_root(text):
    def digest(level, parts):
        return hashlib.sha256(f"{level}:{''.join(parts)}".encode()).hexdigest()

    sections = [[]]
    for paragraph in re.findall(r"[^\n]+\n*|\n+", text or ""):
        sentences = reference_leaves(paragraph)
        assert "".join(sentences) == paragraph
        sections[-1].append(
            digest(
                "paragraph", (digest("sentence", sentence) for sentence in sentences)
            )
        )
        if sections[-1][-1][0] in "01" or paragraph.endswith("\n\n"):
            sections.append([])
    return digest(
        "document", (digest("section", section) for section in sections if section)
    )


def test_merkle_roots_match_only_for_identical_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        LONG_TEXT,
        "a\nb",
        "a\n\nb",
        "a\nb\n",
        "\na\nb",
        "b\na",
        "a. b",
        "a.  b",
        "... a",
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in texts]),
        "fingerprint",
        "tree",
        "at",
    )
    rows = with_fingerprints(docs_df).collect()
    assert [(row.fingerprint[:64], row.tree) for row in rows] == [
        (reference_merkle_root(text), "mine") for text in texts
    ]
    assert len({row.fingerprint for row in rows}) == len({text or "" for text in texts})


def test_similarity_is_fraction_of_text_in_shared_sentences(spark):
    pairs = [
        (None, ""),
        ("One. Two.", "One. Two."),
        ("One. Two.", "One. Three"),
        ("One.", "Two."),
        ("", "One."),
    ]
    versions_df = create_df(spark, VERSION_COLUMNS, [(0, *pair) for pair in pairs])
    fingerprints_df = versions_df.selectExpr(
        f"{fingerprint('old_text')} AS one", f"{fingerprint('new_text')} AS other"
    )
    actual = [
        row.likeness
        for row in compare_fingerprints(fingerprints_df, "one", "other").collect()
    ]
    assert actual == pytest.approx([1, 1, 5 / 14, 0, 0])


def test_similarity_handles_repeated_sentences_and_unpunctuated_text(spark):
    unpunctuated_text = " ".join(random_words(1, 100_000))
    cjk_text = "".join(chr(0x4E00 + int(word[1:])) for word in random_words(2, 3000))
    pairs = [
        (text, text[: len(text) * 3 // 4] + text[::-1][: len(text) // 4])
        for text in (unpunctuated_text, cjk_text, LONG_TEXT)
    ]
    pairs += [
        ("Once. ", "Once. " * 1000),
        (LONG_TEXT + LONG_TEXT, "".join(PARAGRAPHS[::-1])),
    ]
    versions_df = create_df(spark, VERSION_COLUMNS, [(0, *pair) for pair in pairs])
    fingerprints_df = versions_df.selectExpr(
        f"{fingerprint('old_text')} AS one", f"{fingerprint('new_text')} AS other"
    )
    actual = [
        row.likeness
        for row in compare_fingerprints(fingerprints_df, "one", "other").collect()
    ]
    assert actual == pytest.approx([reference_similarity(*pair) for pair in pairs])
    assert min(actual[:3]) > 0.55 and actual[3:] == [0.001, 0.5]


def test_locate_edits_returns_changed_sentence_spans(spark):
    rows = [
        (0, LONG_TEXT, LONG_TEXT),
        (1, LONG_TEXT, LONG_TEXT.replace("Then 😀 77!", "Now 77?")),
        (2, LONG_TEXT, "".join([*PARAGRAPHS[:9], "New. Line.\n", *PARAGRAPHS[9:]])),
        (3, "Twice. Twice. End", "Twice. End"),
        (4, None, "All new"),
        (5, "A.\nB.\n", "B.\nA.\n"),
    ]
    edits = locate_edits(
        with_conflicting_columns(
            create_df(spark, VERSION_COLUMNS, [*rows, rows[4]]), "old", "col"
        )
    ).collect()
    actual = [
        (doc_id, change, rows[doc_id][1 if change == "removed" else 2][start:end])
        for doc_id, change, start, end in edits
    ]
    assert Counter(actual) == Counter(
        [
            (1, "removed", "Then 😀 77!\n"),
            (1, "added", "Now 77?\n"),
            (2, "added", "New. "),
            (2, "added", "Line.\n"),
            (3, "removed", "Twice. "),
            (4, "added", "All new"),
            (4, "added", "All new"),
        ]
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        with_fingerprints(create_documents_df(spark, [])).collect()
        == locate_edits(create_df(spark, VERSION_COLUMNS, [])).collect()
        == []
    )
