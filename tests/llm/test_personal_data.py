"""All addresses, numbers and identifiers in this file are synthetic test data."""

import hashlib
import random
import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    row_multiset,
    create_documents_df,
    generate_text,
    write_tables,
)
from tillroll.llm import personal_data, queries


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        % 10
        == 0
    )


FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}
BASE_COLUMNS = ("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")


def reference_spans(text):
    return sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(FORMATS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )


def plain_base(doc_id, text):
    spans = reference_spans(text)
    counts = Counter(kind for *_, kind in spans)
    digest = hashlib.sha256(
        ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans).encode()
    ).hexdigest()
    return doc_id, *(counts[kind] for kind in FORMATS), digest


def reference_redaction(text, spans):
    parts, max_end = [], 0
    for kind, start, end in spans:
        if start >= max_end:
            parts.append(f"{text[max_end:start]}<{kind}>")
        max_end = max(max_end, end)
    return "".join(parts) + text[max_end:]


def generate_mixed_format_texts(count):
    fragments = [
        *" .-_@+(1é😀\n",
        "a@b.c",
        "1.2.3.4",
        "256",
        "000000000000255",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
    ]
    return [
        "".join(random.Random(seed).choices(fragments, k=14)) for seed in range(count)
    ]


def discovered_identifiers(findings, texts):
    rows = findings.documents.collect()
    return {
        texts[row.doc_id][start:end]
        for row in rows
        for kind, start, end in row.spans
        if kind == "identifier"
    }


def test_known_formats_match_regex_reference(spark, small_dir, corpus):
    expected = Counter(plain_base(row["doc_id"], row["text"]) for row in corpus)
    assert (
        row_multiset(queries.personal_data_spans(spark, small_dir), *BASE_COLUMNS)
        == expected
    )


def test_adjacent_overlapping_and_near_miss_formats_match_reference(spark, tmp_path):
    texts = generate_mixed_format_texts(3000)
    input_dir = write_tables(
        tmp_path, [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)], []
    )
    assert row_multiset(
        queries.personal_data_spans(spark, input_dir), *BASE_COLUMNS
    ) == Counter(map(plain_base, range(3000), texts))


def test_handles_long_runs_and_many_matches(spark):
    texts = [
        "a" * 300_000 + "@",
        "1" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 150_000,
        "😀 a@b.c " * 20_000,
    ]
    spans = dict(
        personal_data.find_personal_data(
            create_documents_df(spark, texts)
        ).documents.collect()
    )
    assert [len(spans[doc_id]) for doc_id in range(5)] == [0, 0, 0, 1, 20_000]
    assert tuple(spans[4][-1]) == ("email", 159_994, 159_999)


@pytest.mark.parametrize("max_broadcast", [0, 1000])
def test_bootstrapping_discovers_identifiers_and_patterns_across_passes(
    spark, monkeypatch, max_broadcast
):
    monkeypatch.setattr(personal_data, "MAX_BROADCAST_PHRASES", max_broadcast)
    local_numbers = [f"555 01{number:02}" for number in range(8)]
    phrases = [
        *(f"Ring +44 20 7946 0{number:03}" for number in range(30)),
        *(f"ring: {number}" for number in local_numbers),
        *(f"{number} (mobile)" for number in local_numbers),
        "ZZ-900123 (mobile)",
        *(f"the user{number}@example.com" for number in range(9)),
        *(f"the {word}" for word in generate_text(0, 60).split()),
        "the 1999-2004 season",
        *["write copied@example.com"] * 50,
        "write 1234567",
    ]
    texts = [
        f"{generate_text(seed, 5)} {phrase} {generate_text(-seed - 999, 5)}"
        for seed, phrase in enumerate(phrases)
    ]
    findings = personal_data.find_personal_data(create_documents_df(spark, texts))
    assert discovered_identifiers(findings, texts) == {*local_numbers, "ZZ-900123"}
    assert row_multiset(findings.patterns, "pattern", "support") == Counter(
        [("ring _", 38), ("_ mobile", 9)]
    )

    first_pass = personal_data.find_personal_data(
        create_documents_df(spark, texts), max_passes=1
    )
    assert discovered_identifiers(first_pass, texts) == set(local_numbers)
    assert first_pass.patterns.collect() == [("ring _", 30, pytest.approx(30 / 39))]


def test_seeds_bootstrap_new_identifier_type(spark):
    codes = [f"K{number}X-77{number}" for number in range(7)]
    texts = [
        *(
            f"{generate_text(seed, 6)} Patient no. {code}."
            for seed, code in enumerate(codes)
        ),
        "no thanks. " * 30,
        "no 123456",
    ]
    seeds = spark.createDataFrame([(code,) for code in codes[:5]], "value string")
    assert discovered_identifiers(
        personal_data.find_personal_data(create_documents_df(spark, texts), seeds),
        texts,
    ) == set(codes)


def test_min_chars_applies_to_discovered_identifiers_but_not_seeds(spark):
    pins = [f"471{number}" for number in range(8)]
    phrases = [
        *(f"PIN {pin}" for pin in pins),
        "PIN 905",
        "locker 7B",
        "page 12",
        "+44 - 2020 - 946000",
        "in 2020",
    ]
    texts = [
        f"{generate_text(seed, 6)} {phrase}" for seed, phrase in enumerate(phrases)
    ]
    docs = create_documents_df(spark, texts)
    seeds = spark.createDataFrame(
        [(code,) for code in [*pins[:6], "7B"]], "value string"
    )
    assert discovered_identifiers(
        personal_data.find_personal_data(docs, seeds), texts
    ) == {*pins, "7B"}
    assert discovered_identifiers(
        personal_data.find_personal_data(docs, seeds, min_chars=3), texts
    ) == {*pins, "7B", "905"}


def test_handles_edge_case_rows_and_empty_table(spark, tmp_path, vacant_dir):
    pii_rows = [(20, "a@b.c", None, None)] * 2 + [
        (20, " 1.2.3.4", None, None),
        (None, "é a@b.c", None, None),
    ]
    spans_df = queries.personal_data_spans(
        spark, write_tables(tmp_path, EDGE_CASE_ROWS + pii_rows, [])
    )
    expected = [(20, "email:0:5")] * 2 + [
        (20, "ip:1:8"),
        (None, "email:2:7"),
        *((row[0], "") for row in EDGE_CASE_ROWS),
    ]
    assert row_multiset(spans_df, "doc_id", "spans") == Counter(expected)
    assert queries.personal_data_spans(spark, vacant_dir).count() == 0


def test_redaction_covers_adjacent_nested_and_overlapping_spans(spark):
    texts = generate_mixed_format_texts(1000)
    docs = create_documents_df(spark, texts)
    findings = personal_data.find_personal_data(docs)
    expected = {
        doc_id: reference_redaction(texts[doc_id], spans)
        for doc_id, spans in findings.documents.collect()
    }
    assert row_multiset(findings.redact(docs), "doc_id", "text") == Counter(
        expected.items()
    )


def test_redaction_handles_edge_case_rows_and_preserves_text_without_pii(
    spark, tmp_path
):
    cases = [
        *[(20, "a@b.c", "<email>")] * 2,
        (
            20,
            "😀 1.2.3.4, K7X-7770 and K8X-8880.",
            "😀 <ip>, <identifier> and K8X-8880.",
        ),
        (None, "é root@1.2.3.4\n", "é <email>\n"),
        (21, "😀 a@b.c " * 20_000, "😀 <email> " * 20_000),
    ]
    rows = EDGE_CASE_ROWS + [(doc_id, text, None, None) for doc_id, text, _ in cases]
    docs = queries.read(spark, write_tables(tmp_path, rows, []), "documents")
    findings = personal_data.find_personal_data(
        docs, spark.createDataFrame([("K7X-7770",)], "value string")
    )
    redacted_df = findings.redact(docs)

    expected_texts = [(doc_id, text) for doc_id, text, *_ in EDGE_CASE_ROWS] + [
        (doc_id, text) for doc_id, _, text in cases
    ]
    expected = Counter(
        (doc_id, text, None if text is None else len(text))
        for doc_id, text in expected_texts
    )
    assert row_multiset(redacted_df, "doc_id", "text", "n_chars") == expected
    assert redacted_df.dtypes == docs.dtypes
    assert_extra_columns_preserved(redacted_df)
    assert findings.redact(docs.limit(0)).isEmpty()
