"""Test rule-based (base) PII spans against reference regexes, and the span model on unseen sentences.

All addresses, numbers and credentials in this file are synthetic test data.
"""

import hashlib
import random
import re

import numpy as np
import pytest

from spendcast.llm import boosting, jobs
from spendcast.llm.pii import (
    detect_pii,
    fit_span_model,
    generate_synthetic_annotations,
    redact,
    starter_model,
)
from spendcast.llm.pii_candidates import KINDS, extract_candidates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_stored_rows,
    with_conflicting_columns,
)


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_luhn_valid(digits):
    return (
        sum(digits[::-2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 13 <= len(extract_digits(value)) <= 19
        and is_luhn_valid(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return starter_model(spark)


def test_base_spans_match_reference_rules_on_random_fragments(spark, model):
    fragments = [
        *"_@.- +(1😀\n",
        "a@b.c",
        "007",
        "255.",
        "256",
        "1.2",
        "4111 1111",
        "+49 30",
    ]
    texts = [
        "".join(random.Random(seed).choices([*fragments, "4111111111111111"], k=25))
        for seed in range(1500)
    ]
    rows = detect_pii(create_documents_df(spark, enumerate(texts)), model).collect()
    assert {kind for text in texts for kind, _, _ in plain_spans(text)} == set(
        REFERENCE_RULES
    )
    for row in rows:
        assert sorted(span[:3] for span in row.spans if span.base) == sorted(
            plain_spans(row.text)
        ), row.text


def test_handles_long_runs_and_thousands_of_spans(spark, model):
    texts = [
        "1" * 200_000,
        "1 " * 100_000,
        "x" * 200_000 + "@",
        "a@b" + ".c" * 50_000,
        "a@b.c " * 5000,
    ]
    rows = (
        detect_pii(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [sum(span.base for span in row.spans) for row in rows] == [0, 0, 0, 1, 5000]


def test_card_base_spans_require_valid_length_and_luhn_checksum(spark, model):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices("0123456789", k=length))
        for length in range(12, 22)
        for _ in range(100)
    ]
    rows = detect_pii(create_documents_df(spark, enumerate(texts)), model).collect()
    cards = {row.text for row in rows if any(span.base for span in row.spans)}
    assert cards == set(filter(plain_spans, texts)) and set(map(len, cards)) == set(
        range(13, 20)
    )


def test_only_valid_cards_are_candidates_inside_number_sequence(spark):
    rng = random.Random(0)
    text = " ".join(str(rng.randrange(1000, 10_000)) for _ in range(600))
    candidates = (
        create_documents_df(spark, [(1, text)])
        .selectExpr(f"inline({extract_candidates('text')})")
        .collect()
    )
    inner_candidates = {
        (KINDS[row.kind], row.start)
        for row in candidates
        if row.start > 0 and row.stop < len(text)
    }
    starts = range(20, len(text) - 19, 20)
    assert inner_candidates and inner_candidates == {
        ("card", start)
        for start in starts
        if is_luhn_valid(extract_digits(text[start : start + 19]))
    }


def test_recall_and_precision_on_unseen_sentences(spark, model):
    unseen_df = generate_synthetic_annotations(spark, 1000, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = detect_pii(unseen_df, model).collect()

    def overlaps_any(span, others):
        return any(
            other.start < span.end and span.start < other.end for other in others
        )

    assert (
        np.mean([overlaps_any(span, row.spans) for row in rows for span in row.truth])
        > 0.93
    )
    assert (
        np.mean(
            [
                overlaps_any(span, row.truth)
                for row in rows
                for span in row.spans
                if not span.base
            ]
        )
        > 0.93
    )


def test_redaction_uses_format_and_context(spark, model):
    expected = {
        "😀 Write to jo.doe@example.com, or 192.0.2.7.": "😀 Write to [EMAIL], or [IP].",
        "Ask jo [at] example [dot] org today": "Ask [EMAIL] today",
        "Please call 202-555-0143 about order 202-555-0144": "Please call [PHONE] about order 202-555-0144",
        "SSN: 987-65-4320": "SSN: [NATIONAL_ID]",
        "Paid by 4111111111111111 5500005555555559 then": "Paid by [CARD] [CARD] then",
        "from +1 (202) 555-0143 198.151.100.200 on": "from [PHONE] [IP] on",
        "use password=b7db7aa4a5fcc78305 for commit 5d190bd7c06284de91015a36974748794293dd8a": (
            "use password=[SECRET] for commit 5d190bd7c06284de91015a36974748794293dd8a"
        ),
        ("é😀 " * 300 + "a@b.c ") * 9: ("é😀 " * 300 + "[EMAIL] ") * 9,
        **{
            text: text
            for text in [
                *EDGE_CASE_TEXTS,
                "Version 2.0 of 2024-01-15 at 12:30:45, note: nothing",
            ]
        },
    }
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text in expected] * 2),
        "spans",
        "value",
        "kind",
    )
    redacted_df = redact(docs, model)
    assert redacted_df.columns == docs.columns
    assert [(row.text, row.spans) for row in redacted_df.collect()] == [
        (text, "mine") for text in expected.values()
    ] * 2
    assert redact(create_documents_df(spark, []), model).collect() == []


def test_value_format_distinguishes_secrets_from_ordinary_words(spark, model):
    # These cases are handwritten, so they are independent of the training data generator.
    negative_examples = [
        "The key: patience and practice.",
        "Primary key: customer_id",
        "sorted(rows, key=lambda r: r.x)",
        "The secret is consistency, and the key was preparation.",
        "Error: password is required",
        "Token: identifier",
        "connect(user=user, password=password)",
        "token = tokenizer.encode(text)",
        'password = os.environ["DB_PASSWORD"]',
        "api_key: ${SERVICE_API_KEY}",
        "Password: ********",
        "key: /etc/ssl/private/server.pem",
        '{"key": "background_color", "token": "openBracket"}',
        "Invoice number 415-555-2671 is overdue",
        "See https://example.org:8080/docs?page=introduction",
    ]
    expected = {
        "password=Tr0ub4dor;xy&3zz": "password=[SECRET]",
        "Server=db;Password=s3cr3tPass9;Timeout=300000": "Server=db;Password=[SECRET];Timeout=300000",
        "My number is 415-555-2671": "My number is [PHONE]",
        "my password is hunter2024": "my password is [SECRET]",
        "Her passphrase was Blue!Horse77, sadly.": "Her passphrase was [SECRET], sadly.",
        "postgres://admin:sw0rdfish@localhost/shop": "postgres://admin:[SECRET]@localhost/shop",
        '{"password": "sunshine"}': '{"password": "[SECRET]"}',
        "export API_KEY=9f8e7d6c5b4a39281706f5e4": "export API_KEY=[SECRET]",
        **dict(zip(negative_examples, negative_examples)),
    }
    redacted = (
        redact(create_documents_df(spark, enumerate(expected)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert dict(zip(expected, (row.text for row in redacted))) == expected


def test_job_reports_base_spans_and_ignores_plain_prose(spark, sample_dir):
    result_df = jobs.find_personal_data(spark, sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    rows_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        expected_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in plain_spans(text)
        ]
        assert (
            rows_by_id[doc_id].base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert list(rows_by_id[doc_id][1:5]) == [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_RULES
        ]
        assert set(expected_spans) <= set(rows_by_id[doc_id].spans.split(","))
        assert extract_digits(text) or not rows_by_id[doc_id].spans


def test_boosted_trees_learn_interaction_are_calibrated_and_match_sql(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(0, 4, (6000, 3)).astype(float)
    true_probabilities = np.where((features[:, 0] > 0) & (features[:, 1] < 2), 0.8, 0.1)
    labels = rng.random(6000) < true_probabilities
    trees = boosting.fit_trees(features[:4000], labels[:4000], count=8, depth=2)
    margins = boosting.predict_margins(trees, features[4000:])
    slope, intercept = boosting.fit_calibration(margins, labels[4000:])
    assert (
        np.abs(
            boosting.sigmoid(slope * margins + intercept) - true_probabilities[4000:]
        ).mean()
        < 0.03
    )
    features_df = spark.sql(
        f"VALUES {', '.join(f'array{tuple(row)}' for row in features[4000:4050].tolist())}"
    )
    sql_margins = [
        row[0]
        for row in features_df.selectExpr(boosting.margin_sql(trees, "col1")).collect()
    ]
    assert sql_margins == pytest.approx(margins[:50])


def test_fit_span_model_raises_without_annotations(spark):
    with pytest.raises(ValueError, match="too few"):
        fit_span_model(generate_synthetic_annotations(spark, 0))
