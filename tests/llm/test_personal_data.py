"""Tests comparing PII detection with Python regexes. All addresses and numbers are fictional."""

import hashlib
import random
import re

from pyspark.sql.functions import col, inline

from cargomix.llm import queries
from cargomix.llm.personal_data import (
    BootstrapSettings,
    find_personal_data,
    find_known_pii_spans,
    redact_personal_data,
)
from cargomix.small_tables import create_small_df
from tests.llm.corpus import assert_columns_preserved, documents, create_documents_df
from tests.tables import get_query_plan, run_sql, values


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_valid_card_number(text: str) -> bool:
    luhn_terms = (
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return 13 <= len(extract_digits(text)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple[int, int, str]]:
    return [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_known_pii_spans_match_reference_patterns(spark):
    fragments = [
        *"a_.@ -+(0é😀\n",
        "x@y.z",
        "1.2",
        ".255",
        ".0256",
        "4111 1111 1111 1111",
        "+49 30 12345",
        "67",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 25))) for _ in range(3000)]
    pii_df = documents(spark, texts).withColumn(
        "found", find_known_pii_spans(col("text"))
    )
    expected = [*map(find_reference_spans, texts)]
    assert {kind for spans in expected for *_, kind in spans} == set(
        REFERENCE_PII_PATTERNS
    )
    assert [
        [*map(tuple, spans)] for spans in values(pii_df, "found", order=["doc_id"])
    ] == expected


def test_bootstrapping_discovers_new_identifier_formats(spark):
    texts = [
        *(f"Call me on +44 20 7946 0{i:03} today" for i in range(60)),
        *(f"Call me on (030) 555-01{i:02} please" for i in range(9)),
        "Her desk has (040) 555-0177.",
        *(f"It shipped on 2024-01-{i:02} as v{i}.0.17" for i in range(1, 31)),
        *["Paid with 4111111111111111"] * 50,
        "Paid with voucher-77",
    ]

    def find_identifiers(max_rounds: int) -> set[str]:
        pii_df = find_personal_data(
            documents(spark, texts), settings=BootstrapSettings(max_rounds=max_rounds)
        )
        spans = (
            pii_df.select("text", inline("spans"))
            .filter("kind = 'identifier'")
            .collect()
        )
        return {span.text[span.start : span.end] for span in spans}

    context_matches = {f"(030) 555-01{i:02}" for i in range(9)}
    assert find_identifiers(max_rounds=1) == context_matches
    assert find_identifiers(max_rounds=4) == context_matches | {"(040) 555-0177"}


def test_custom_seeds_and_learned_shapes_detect_pii_missed_by_builtin_patterns(spark):
    cards = [
        card
        for card in map(str, range(4 * 10**15, 4 * 10**15 + 90))
        if is_valid_card_number(card)
    ]
    texts = [
        f"{card}, +1 (200) 555-010{i}, client no. KD-9000{i}"
        for i, card in enumerate(cards)
    ]
    # The adjacent phone and card numbers merge into regex matches that fail validation.
    texts.append(
        "+1 (300) 555-0199 4111111111111111, client no. XY-123456, order AB-12"
    )
    seeds_df = create_small_df(
        spark, [(f"KD-9000{i}",) for i in range(9)], "value string"
    )
    redacted_df = redact_personal_data(
        documents(spark, texts), BootstrapSettings(more_seeds=seeds_df)
    )
    expected = "[IDENTIFIER] [IDENTIFIER], client no. [IDENTIFIER], order AB-12"
    assert values(redacted_df, "text", order=["doc_id"])[-1] == expected


def test_redaction_handles_overlaps_edge_case_rows_and_long_texts(spark):
    long_runs = " ".join(fragment * 100_000 for fragment in ("a", "1", "1.2 ", "a."))
    cases = [
        (None, "é😀 a@b.cc\ufeff and 10.0.0.1", "é😀 [EMAIL]\ufeff and [IP]"),
        (1, None, None),
        (2, "", ""),
        *[(3, "1.2.3.4@x.org, +4222222222222.", "[EMAIL], [PHONE].")] * 2,
        (4, "version 2.0", "version 2.0"),
        (5, f"{long_runs} x@{'b.' * 50_000}c", f"{long_runs} [EMAIL]"),
        (6, "é a@b.cc" * 20_000, "é [EMAIL]" * 20_000),
    ]
    redacted_df = redact_personal_data(
        create_documents_df(spark, [case[:2] for case in cases])
    )
    assert [row.text for row in redacted_df.collect()] == [case[2] for case in cases]
    assert_columns_preserved(redacted_df)


def test_spans_query_matches_reference_without_python_udfs(spark, data_dir):
    pii_df = queries.personal_data_spans(spark, data_dir)
    texts = run_sql(
        data_dir, "SELECT coalesce(text, '') FROM documents ORDER BY doc_id"
    )[0]
    for row, text in zip(sorted(pii_df.collect()), texts.to_pylist(), strict=True):
        expected = ",".join(
            f"{kind}:{start}:{end}" for start, end, kind in find_reference_spans(text)
        )
        assert row.base_sha256 == hashlib.sha256(expected.encode()).hexdigest()
        assert row.spans.startswith(expected) and row[1:5] == tuple(
            map(expected.count, REFERENCE_PII_PATTERNS)
        )
    assert "Python" not in get_query_plan(
        pii_df
    ) and "hashpartitioning" not in get_query_plan(pii_df)
