"""Tests for PII detection and redaction. All addresses, numbers and account names are synthetic."""

import re
import time
from hashlib import sha256

from hypothesis import given, settings
from hypothesis import strategies as st

from stayatlas.llm.pii import BootstrapConfig, find_personal_data
from stayatlas.llm.pii_rules import RULES, identifiers
from stayatlas.llm.queries import personal_data
from tests.llm.corpus import (
    to_multiset,
    make_docs_df,
    generate_text,
    with_edge_case_rows,
)


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    weighted = [
        digit * (1 + i % 2) for i, digit in enumerate(extract_digits(match)[::-1])
    ]
    return (
        13 <= len(weighted) <= 19 and sum(n - 9 * (n > 9) for n in weighted) % 10 == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}
FRAGMENTS = [
    *"a.@_+- ()1é",
    "b.c",
    "@x.y",
    "25",
    "256",
    "0001",
    "1.2.",
    "42" * 8,
    "+1 555",
]


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_rules_match_reference_regexes(text):
    assert [
        (kind, *span) for kind in RULES for span in RULES[kind](text)
    ] == reference_spans(text)


def test_rules_run_in_linear_time_on_adversarial_input():
    start_time = time.process_time()
    for unit in ("a", "1", "1 ", "1.", "a.", "@a", "+1(", "a@b.c_", "_"):
        for rule in (*RULES.values(), identifiers):
            list(rule(unit * 100_000))
    assert time.process_time() - start_time < 5


def test_identifier_detection_skips_ordinary_words():
    text = "ask @ann_b, (ann@intranet) or --AB-12/7... not ______, x12 or well-known @"
    actual = [text[start:end] for start, end in identifiers(text)]
    assert actual == ["@ann_b", "ann@intranet", "AB-12/7"]


def test_bootstrapping_finds_many_identifiers_from_few_seeds(spark):
    texts = [f"reach me at user{n}@mail.example" for n in range(6)]
    texts += [f"reach me at member_{n}" for n in range(40)]
    result = find_personal_data(make_docs_df(spark, list(enumerate(texts))))
    assert dict(result.mentions.groupBy("kind").count().collect()) == {
        "email": 6,
        "identifier": 40,
    }


def test_patterns_learned_from_seeds_detect_unseen_identifiers(spark, tiny_batches):
    texts = [
        *(f"Customer contact: user{n}@mail.example" for n in range(30)),
        *(f"customer contact ACC-{n}000" for n in range(1, 9)),
        *(f"billed to ACC-{n}000" for n in range(1, 10)),
        *(f"see the user{n}@mail.example" for n in range(5)),
        *[f"see the {word}" for word in ("sights", "sea", "manual")] * 5,
        "see the RFC-2822",
        "Lost: ACC-1000!",
    ]

    def run_bootstrap(iterations):
        result = find_personal_data(
            make_docs_df(spark, list(enumerate(texts))),
            BootstrapConfig(turns=iterations),
        )
        values = [
            row.value for row in result.mentions.where("kind = 'identifier'").collect()
        ]
        return values, {row.phrase for row in result.patterns.collect()}

    values, phrases = run_bootstrap(iterations=1)
    assert (
        set(values) == {f"ACC-{n}000" for n in range(1, 9)}
        and values.count("ACC-1000") == 3
    )
    assert phrases == {"contact", "customer contact"}
    values, phrases = run_bootstrap(iterations=4)
    assert (
        set(values) == {f"ACC-{n}000" for n in range(1, 10)} and "billed to" in phrases
    )


def test_spans_and_redaction_are_correct_for_each_edge_case_row(spark):
    redactions = {
        "😀 a@b.example, 10.0.0.1 or +1 (555) 010-9999": "😀 <EMAIL>, <IP> or <PHONE>",
        "4242 4242 4242 4242 but not 4242424242424241": "<CARD> but not 4242424242424241",
        "root@10.0.0.1.": "<EMAIL>.",
        f"{generate_text(0, 20_000, vocabulary=9)} 1.1.1.1": f"{generate_text(0, 20_000, vocabulary=9)} <IP>",
    }
    docs = [
        doc
        for doc in with_edge_case_rows(list(redactions))
        if not (doc[1] or "").startswith("xxx")
    ]
    result = find_personal_data(make_docs_df(spark, docs, spans=1, row_key=2, masked=3))
    actual = to_multiset((doc_id, *spans) for doc_id, spans in result.spans().collect())
    assert actual == to_multiset(
        (doc_id, *reference_spans(text)) for doc_id, text in docs
    )
    assert to_multiset(result.redacted()) == to_multiset(
        (doc_id, redactions.get(text, text), 1, 2, 3) for doc_id, text in docs
    )


def test_job_reports_spans_without_flagging_clean_documents(
    spark, corpus_dir, documents
):
    def build_expected_row(doc):
        spans = reference_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return (
            doc["doc_id"],
            *counts,
            sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    assert to_multiset(personal_data(spark, corpus_dir)) == to_multiset(
        map(build_expected_row, documents)
    )


def test_bootstrapping_finds_all_access_tokens_from_seed_file(
    spark, corpus_dir, documents, tmp_path
):
    token_pattern = re.compile("[0-9a-f]{40}")
    matches = [
        (doc["doc_id"], match)
        for doc in documents
        for match in token_pattern.finditer(doc["text"])
    ]
    tokens = sorted({match[0] for _, match in matches})
    seed_file = tmp_path / "seeds.txt"
    seed_file.write_text("\n".join([*tokens[:4], tokens[0], "", "in-no-text-1"]))
    rows = personal_data(spark, corpus_dir, str(seed_file)).collect()
    detected = {
        (row.doc_id, s)
        for row in rows
        for s in row.spans.split(",")
        if "identifier" in s
    }
    assert len(tokens) > 8
    assert detected == {
        (doc_id, f"identifier:{m.start()}:{m.end()}") for doc_id, m in matches
    }
