"""Tests for regex-based PII spans and the additional spans detected by the model.

Every name, number, address and key in this file is synthetic.
"""

import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creaseline.llm import pii, queries
from tests.compare import assert_same_rows
from tests.llm.texts import EDGE_CASE_ROWS, sha256, add_conflicting_columns

FRAGMENTS = [
    *"a_@.-+( 0é🏏",
    "1.2",
    ".255",
    ".256",
    "b@c.d",
    "4111111111111111",
    "+44 20 7946",
]
PII_CASES = {
    "Please ask Maria Valdoren today": "Please ask [NAME] today",
    "Dear Dr. Xanthe Quorrel, thanks": "Dear Dr. [NAME], thanks",
    "call (415) 555-0134 now": "call [LOCAL_PHONE] now",
    "her SSN is 219-09-9999.": "her SSN is [NATIONAL_ID].",
    "born 1984-02-29 in town": "born [BIRTH_DATE] in town",
    "lives at 12 Hollow Oak Lane.": "lives at [ADDRESS].",
    "IBAN GB82 WEST 1234 5698 7654 32": "IBAN [BANK_ACCOUNT]",
    "from 2001:db8::8a2e:370:7334 only": "from [IPV6] only",
    'token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': 'token = "[SECRET]"',
    "mail ann [at] example [dot] org": "mail [SPELLED_EMAIL]",
    "🏏 a.b@example.com or +1 (202) 555-0100": "🏏 [EMAIL] or [PHONE]",
    "10.0.0.1 4111111111111111": "[IP] [PAYMENT_CARD]",
}
NON_PII_TEXTS = [
    "Under the General Public License, released 2020-01-31 in New York.",
    "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0 and version 1.2.3.400",
    "order 4111111111111112, invoice 219-09-9999, Mark Street",
]


def reference_spans(text: str | None) -> list[tuple]:
    def extract_digits(span):
        return [int(digit) for digit in re.findall("[0-9]", span)]

    def is_card(span):
        luhn_sum = sum(
            sum(divmod(d * (1 + n % 2), 10))
            for n, d in enumerate(extract_digits(span)[::-1])
        )
        return 16 <= len(extract_digits(span)) <= 19 and luhn_sum % 10 == 0

    def is_ip(span):
        return max(map(int, span.split("."))) <= 255

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", is_ip),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda span: 8 <= len(extract_digits(span)) <= 15,
        ),
    ]
    return [
        (pii_type, *match.span())
        for pii_type, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def untrained(docs_of) -> pii.SpanModel:
    return pii.fit_span_model(docs_of([]))


def test_sample_corpus_matches_reference(spark, sample_dir, sample_rows):
    texts, extra_types = dict(sample_rows), set()
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert len(rows) == len(texts)
    for doc_id, *counts, digest, spans in rows:
        base_spans = [
            "{}:{}:{}".format(*span) for span in reference_spans(texts[doc_id])
        ]
        base_types = [span.partition(":")[0] for span in base_spans]
        assert counts == [
            base_types.count(pii_type) for pii_type in ("email", "ip", "card", "phone")
        ]
        assert digest == sha256(",".join(base_spans)) and spans.startswith(
            ",".join(base_spans)
        )
        extra_types |= {
            span.partition(":")[0]
            for span in spans.split(",")[len(base_spans) :]
            if span
        }
    assert "secret" in extra_types and extra_types <= {
        "secret",
        "payment_card",
        "local_phone",
    }


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_base_spans_match_reference_regexes(untrained, text):
    assert [span[:3] for span in untrained.spans(text) if span[3]] == reference_spans(
        text
    )


def test_estimates_labeler_reliabilities_without_labels():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.6])
    is_correct = rng.random((40_000, 3)) < true_reliabilities
    votes = rng.choice([-1, 1], (40_000, 1)) * np.where(is_correct, 1, -1)
    vote_patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.8), False, False, True, 0
    )
    estimates = pii.estimate_reliabilities(
        np.zeros(len(vote_patterns), int), vote_patterns, counts
    )
    assert estimates[0] == pytest.approx(true_reliabilities, abs=0.03)


def test_masks_pii_without_false_positives(docs_of):
    docs = docs_of([*PII_CASES, *NON_PII_TEXTS])
    masked_df = pii.mask_pii(docs, pii.fit_span_model(docs)).orderBy("doc_id")
    assert [row.text for row in masked_df.collect()] == [
        *PII_CASES.values(),
        *NON_PII_TEXTS,
    ]


def test_falls_back_to_classifier_when_all_labelers_abstain(docs_of, untrained):
    training_texts = [
        f"phone hotline 020 7946 {1000 + n} word{'abcdefgh'[n % 8] * n}"
        for n in range(30)
    ]
    model = pii.fit_span_model(docs_of(training_texts))
    unlabeled_text = "the hotline 020 7946 0958"
    assert untrained.spans(unlabeled_text) == []
    assert model.spans(unlabeled_text) == [("local_phone", 12, 25, False)]


def test_handles_edge_case_rows(docs_of):
    rows = EDGE_CASE_ROWS + [(None, "x " * 100_000 + "a@b.cd")] * 2
    docs = add_conflicting_columns(docs_of(rows), "spans", "found")
    model = pii.fit_span_model(docs)
    spans_df = pii.detect_pii(docs, model).selectExpr("doc_id", "inline_outer(spans)")
    email_spans = [(None, "email", 200_000, 200_006, True)] * 2
    assert_same_rows(
        spans_df,
        [(doc_id, None, None, None, None) for doc_id, _ in EDGE_CASE_ROWS]
        + email_spans,
    )
    masked_df = pii.mask_pii(docs, model).select("doc_id", "text")
    assert_same_rows(
        masked_df, EDGE_CASE_ROWS + [(None, "x " * 100_000 + "[EMAIL]")] * 2
    )
    assert pii.detect_pii(docs.limit(0), model).collect() == []


@pytest.mark.parametrize("part", ["a", "1", "1.", "+1(", "a@", "Aa ", "a-", "a at "])
def test_scans_repetitive_input_in_linear_time(untrained, part):
    start_time = time.process_time()
    untrained.spans(part * 50_000 + " @ 1 : dot ")
    assert time.process_time() - start_time < 8
