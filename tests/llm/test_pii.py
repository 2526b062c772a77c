"""Tests for PII detection and masking. All addresses, numbers and secrets are synthetic test data."""

import hashlib
import random
import re

from playloom.llm.pii import Bootstrap, detect_pii, mask_pii
from playloom.llm.queries import personal_data_spans
from playloom.sources.tables import create_small_table
from tests.helpers import (
    assert_rows,
    data_dir,
    collect_dicts,
    read_stored_rows,
    collect_sorted_tuples,
)
from tests.llm.samples import (
    make_document,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + n % 2), 10))
            for n, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def brute_force(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_spans(result, by_rule):
    return [
        (
            row["doc_id"],
            [
                (s["kind"], s["start"], s["end"])
                for s in row["spans"]
                if s["by_rule"] == by_rule
            ],
        )
        for row in collect_dicts(result.documents)
    ]


def test_rule_based_detection_matches_brute_force(spark):
    rng = random.Random(0)
    fragments = [
        *"@.+- ()_a🎵é\n",
        "a@b.c",
        "1.2.",
        "255",
        "256",
        "0" * 12,
        "4111 1111",
        "11111111",
        "+1 (555) ",
        "9",
    ]
    rows = [
        (100 + n, "".join(rng.choices(fragments, k=40))) for n in range(400)
    ] + edge_case_rows()
    result = detect_pii(with_conflicting_columns(documents(spark, rows)))
    expected = [(row[0], brute_force(row[1])) for row in rows]
    assert {span[0] for _, spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    assert sorted(collect_spans(result, True), key=str) == sorted(expected, key=str)
    for (_, rule_spans), (_, bootstrap_spans) in zip(
        collect_spans(result, True), collect_spans(result, False)
    ):
        assert not any(
            a[1] < b[2] and b[1] < a[2] for a in rule_spans for b in bootstrap_spans
        )


def test_scans_long_inputs_in_linear_time_without_stack_overflow(spark):
    rows = [
        (1, "7" * 200_000),
        (2, "a" * 200_000 + "@"),
        (3, "a@" + "b." * 100_000 + "c"),
        (4, "é 1.1.1.1 " * 20_000),
    ]
    spans_by_doc_id = dict(
        collect_spans(
            detect_pii(documents(spark, rows), bootstrap=Bootstrap(max_rounds=0)), True
        )
    )
    ip_spans = [("ip", 10 * n + 2, 10 * n + 9) for n in range(20_000)]
    assert spans_by_doc_id == {1: [], 2: [], 3: [("email", 0, 200_003)], 4: ip_spans}


def test_bootstrapping_runs_until_convergence(spark):
    prefixes = [f"Code {letter}:" for letter in "abcdefg"]
    texts = [
        f"{prefix} ID-{1000 + n + offset}"
        for n, prefix in enumerate(prefixes)
        for offset in (0, 1)
    ]
    seeds_df = create_small_table(
        spark, [("ID-1000", "badge")], "instance string, kind string"
    )
    permissive_params = Bootstrap(doubt=0, min_score=0.001, min_support=1)
    result = detect_pii(documents(spark, enumerate(texts)), seeds_df, permissive_params)
    assert sorted(
        (row[0], row[3]) for row in collect_sorted_tuples(result.entities)
    ) == [(f"ID-{1000 + n}", n) for n in range(8)]


def test_bootstrapping_discovers_new_identifiers_from_context_patterns(
    spark, as_if_huge
):
    texts = [f"Please ring +1 555 010 {1000 + n} today" for n in range(60)]
    texts += [f"Please ring 555-{2000 + n} today" for n in range(12)]
    texts += [f"Fax: 555-{2000 + n}." for n in range(12)] + [
        "Fax: 555-7777.",
        "Seen at 555-7777 too",
    ]
    texts += [f"Order no. {900_000 + n} shipped" for n in range(30)] + [
        "Order no. +1 555 010 1000 shipped"
    ] * 200
    texts += [f"Patient PT-{4000 + n} left" for n in range(9)] + [
        'token = "0a1b2c3d4e5f"'
    ]
    seeds_df = create_small_table(
        spark,
        [(f"PT-{4000 + n}", "patient") for n in range(8)],
        "instance string, kind string",
    )
    result = detect_pii(documents(spark, enumerate(texts)), seeds_df)

    discovered = {
        instance: (kind, round_num)
        for instance, kind, _, round_num in collect_sorted_tuples(result.entities)
        if round_num
    }
    first_round_phones = {f"555-{2000 + n}": ("phone", 1) for n in range(12)}
    assert discovered == {
        **first_round_phones,
        "555-7777": ("phone", 2),
        "PT-4008": ("patient", 1),
    }
    bootstrap_spans = {
        texts[doc_id]: spans for doc_id, spans in collect_spans(result, False)
    }
    assert bootstrap_spans["Seen at 555-7777 too"] == [("phone", 8, 16)]
    assert bootstrap_spans[texts[-1]] == [("secret", 9, 21)]
    assert (
        bootstrap_spans[texts[0]] == bootstrap_spans["Order no. 900000 shipped"] == []
    )
    assert {"ring {}", "fax: {}"} <= {
        row["pattern"] for row in collect_dicts(result.patterns)
    }


def test_masking_replaces_all_spans_and_preserves_other_text(spark):
    cases = [
        (None, "🎵 é a@b.cd,\n10.0.0.1", "🎵 é <email>,\n<ip>"),
        (7, "a@1.2.3.4 or +4111 1111 1111 1111.", "<email> or +<card>."),
        (7, "x 1.2.3.4@b.cd y", "x <email> y"),
        (8, "é a@b.cd " * 20_000, "é <email> " * 20_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases] + edge_case_rows())
    )
    masked_df = mask_pii(docs_df)
    assert masked_df.columns == docs_df.columns
    expected = [(doc_id, text) for doc_id, _, text in cases] + edge_case_rows()
    assert_rows(
        masked_df.select(docs_df.columns[:5]), [make_document(*row) for row in expected]
    )


def test_handles_empty_input(spark):
    assert detect_pii(documents(spark, [])).documents.count() == 0
    assert mask_pii(documents(spark, [])).count() == 0


def test_personal_data_spans_query_matches_brute_force_plus_secrets(spark):
    expected = []
    for row in read_stored_rows(data_dir("sf0.01"), "documents"):
        rule_spans = brute_force(row["text"])
        secret_spans = [
            ("secret", *match.span(1))
            for match in re.finditer(r'"([0-9a-f]{40})"', row["text"])
        ]
        serialized_rule_spans, serialized_all_spans = (
            ",".join(
                f"{kind}:{start}:{end}"
                for kind, start, end in sorted(spans, key=lambda span: span[1])
            )
            for spans in (rule_spans, rule_spans + secret_spans)
        )
        counts = [
            sum(span[0] == kind for span in rule_spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(serialized_rule_spans.encode()).hexdigest(),
                serialized_all_spans,
            )
        )
    assert_rows(personal_data_spans(spark, data_dir("sf0.01")), expected)
