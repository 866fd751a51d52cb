"""Tests for PII detection and masking. All addresses, numbers and accounts are synthetic or published examples."""

import random
import re
from hashlib import sha256

import pytest

from shelfscope.llm import queries
from shelfscope.llm.pii import find_personal_data, mask_personal_data
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_document_rows,
    documents,
    read_sample_rows,
    write_corpus,
)
from tests.support import assert_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(match)))
    )
    return 13 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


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


def reference_pii_summary(doc_id, text):
    spans_by_kind = [
        [
            f"{kind}:{m.start()}:{m.end()}"
            for m in re.finditer(pattern, text or "")
            if is_valid(m[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    return (
        doc_id,
        *map(len, spans_by_kind),
        sha256(",".join(sum(spans_by_kind, [])).encode()).hexdigest(),
    )


def test_base_spans_match_reference_rules(spark, tmp_path):
    fragments = [
        "a@b.c",
        "@",
        ".",
        "_",
        "+",
        "-",
        " ",
        "\n",
        "🙂",
        "é",
        "1",
        "007",
        "256",
        "(",
        ")",
    ]
    fragments += ["1.2.3.4", "4111 1111 1111 1111", "+1 (555) 010-2345", "000000000000"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        *(text for (text,) in read_sample_rows("documents", "text")),
    ]
    rows = [*enumerate(texts), (None, "a@b.c"), (None, "a@b.c")]
    result = queries.personal_data(
        spark, write_corpus(tmp_path, documents=make_document_rows(rows))
    )
    assert_rows(result.drop("spans"), (reference_pii_summary(*row) for row in rows))


def test_detects_additional_pii_types_using_checksums_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": [("iban", 4, 31, 0.8)],
        "IBAN BE68 5390 0754 7034 BIC": [("iban", 5, 24, 1.0)],
        "pay DE88 3704 0044 0532 0130 00 now": [],
        "SSN: 123-45-6789": [("ssn", 5, 16, 0.65)],
        "part 123-45-6789": [],
        "SSN: 666-45-6789": [],
        "call (212) 555-0147": [("local_phone", 5, 19, 0.65)],
        "call about order 212-555-0147": [],
        "version 1.2.3.4": [("ip", 8, 15, 0.5)],
        "10.0.0.1 is the host": [("ip", 0, 8, 1.0)],
    }
    spans_by_doc = collect_column_by_id(
        find_personal_data(documents(spark, list(cases))), "personal_data"
    )
    assert [[tuple(span.values()) for span in spans] for spans in spans_by_doc] == list(
        cases.values()
    )


def test_context_propagates_across_adjacent_matches_and_lists(spark):
    phone_a = "212-555-0147"
    phone_b = "212-555-0148"
    mask = "[LOCAL_PHONE]"
    cases = {
        f"Phone: {phone_a}, {phone_b}": f"Phone: {mask}, {mask}",
        f"🙂 Phone: {phone_a} (home), {phone_b}": f"🙂 Phone: {mask} (home), {mask}",
        f"{phone_a}, {phone_b} (fax)": f"{mask}, {mask} (fax)",
        f"Phone: {f'{phone_a}, ' * 300}or {phone_b}": f"Phone: {f'{mask}, ' * 300}or {mask}",
        f"SSN: {'666-45-6789; ' * 4}123-45-6789": f"SSN: {'666-45-6789; ' * 4}[SSN]",
        f"Phone: {phone_a} if you need spare part {phone_b}": f"Phone: {mask} if you need spare part {phone_b}",
        f"parts {phone_a}, {phone_b}": f"parts {phone_a}, {phone_b}",
        f"call about order {phone_a}, {phone_b}": f"call about order {phone_a}, {phone_b}",
    }
    masked = mask_personal_data(find_personal_data(documents(spark, list(cases))))
    assert collect_column_by_id(masked, "text") == list(cases.values())


def test_masking_changes_only_detected_spans(spark):
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        "﻿🙂 a@b.org, 10.0.0.1": "﻿🙂 [EMAIL], [IP]",
        "4111111111111111@b.org end": "[EMAIL] end",
        "+4222222222222": "[PHONE]",
    }
    annotated = find_personal_data(documents(spark, list(cases), "personal_data"))
    assert collect_column_by_id(mask_personal_data(annotated), "text") == list(
        cases.values()
    )


@pytest.mark.parametrize("run", ["7", "7 ", "a", "a@b.org "], ids=repr)
def test_long_repeated_sequences_do_not_overflow(spark, run):
    text = run * (300_000 // len(run) ** 2) + "\nx@" + "y." * 20_000 + "z"
    masked = mask_personal_data(find_personal_data(documents(spark, [text])))
    expected = text.partition("\n")[0].replace("a@b.org", "[EMAIL]") + "\n[EMAIL]"
    assert collect_column_by_id(masked, "text") == [expected]


@pytest.mark.parametrize(
    "line_counts", [(1, 42, 43, 64, 127, 128, 129), (20_000,)], ids=str
)
def test_fully_masks_logs_with_many_spans(spark, line_counts):
    line = "192.0.2.7 1.2.3.456 +4222222222222\n"
    masked_line = "[IP] 1.2.3.456 [PHONE]\n"
    annotated = find_personal_data(documents(spark, [line * n for n in line_counts]))
    assert collect_column_by_id(mask_personal_data(annotated), "text") == [
        masked_line * n for n in line_counts
    ]


def test_plan_has_no_python_udf_or_shuffle_and_runs_each_regex_once(spark):
    masked = mask_personal_data(
        find_personal_data(spark.range(1).selectExpr("string(id) text"))
    )
    plan = masked._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
    assert plan.count("regexp_extract_all") == 7
