"""All credentials in these tests are fake and grant no access."""

import random
import re
import string

import pyarrow as pa
import pytest

from rackpulse.llm.secret_scan import (
    ALPHABET,
    fit_randomness,
    generate_labelled_samples,
    redact_secrets,
    scan_secrets,
)
from tests.llm.samples import (
    create_documents_df,
    create_test_df,
    edge_case_rows,
    sort_rows,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 12),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}
IDENTIFIERS = """
    parseHttpResponseHeaders AbstractSingletonProxyFactoryBean MAX_RETRY_ATTEMPTS_ALLOWED get_user_by_email_address
    src/main/java/org/example internationalization content-security-policy XMLHttpRequestUpload base64_encode_string
    getElementsByClassName release-2024-03-15-final Donaudampfschifffahrt convertUtf8ToUtf16 TestCaseNumber12345
""".split()


@pytest.fixture(scope="module")
def model(spark, medium_archive):
    return fit_randomness(
        generate_labelled_samples(
            spark.read.parquet(f"{medium_archive}/documents.parquet")
        )
    )


def brute_force(text: str, model) -> list[tuple]:
    def score_randomness(value: str) -> float:
        codes = [0, *(ALPHABET.index(char) + 1 for char in value)]
        return (
            sum(
                model.ratios[prev * len(ALPHABET) + curr - 1]
                for prev, curr in zip(codes, codes[1:])
            )
            / 1000
        )

    spans = [
        (kind, *match.span(), match.start(group))
        for kind, (pattern, group, min_length) in RULES.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    candidates = re.finditer("[A-Za-z0-9+/_-]{16,}", text)
    spans += [
        ("random", *match.span(), match.start())
        for match in candidates
        if score_randomness(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_secret_edge_cases() -> list[tuple]:
    rng = random.Random(0)
    fragments = [
        *(
            "password",
            "PassWd",
            "secret",
            "ſecret",
            "token",
            "API_KEY",
            "apikey",
            "=",
            " = ",
            ":",
            "\t=",
            "'",
            '"',
        ),
        *(
            " ",
            "\n",
            "😀",
            "é",
            ".",
            "AKIA",
            "ABCDEFG",
            "0123abcd",
            "01234",
            "password=",
            "token: ",
            "qZ8xK2vJ9wQ7mB4z",
        ),
    ]
    rows = [(doc_id, "".join(rng.choices(fragments, k=60))) for doc_id in range(400)]
    return rows + [
        (500, "token: secret = abcdefghijklmn"),
        (501, "é password=0123456789abcdef01 " * 5000),
        *edge_case_rows(),
    ]


def test_spans_match_regex_reference(spark, model):
    actual = scan_secrets(
        create_documents_df(spark, generate_secret_edge_cases()), model
    ).collect()
    expected = [
        (doc_id, brute_force(text or "", model))
        for doc_id, text in generate_secret_edge_cases()
    ]
    assert {span[0] for _, spans in expected for span in spans} == {*RULES, "random"}
    assert sort_rows(
        (row.doc_id, list(map(tuple, row.spans))) for row in actual
    ) == sort_rows(expected)


def test_redaction_replaces_exactly_the_secret_characters(spark, model):
    def redact(text: str) -> str:
        secret_indices = {
            i
            for _, _, end, start in brute_force(text, model)
            for i in range(start, end)
        }
        return re.sub(
            "§+",
            "§",
            "".join(
                "§" if i in secret_indices else char for i, char in enumerate(text)
            ),
        )

    documents_df = create_documents_df(spark, generate_secret_edge_cases())
    result_df = redact_secrets(documents_df, model, marker="§")
    assert result_df.columns == documents_df.columns
    expected = [
        (doc_id, text and redact(text)) for doc_id, text in generate_secret_edge_cases()
    ]
    assert sort_rows(result_df.select("doc_id", "text")) == sort_rows(expected)


def test_redaction_preserves_byte_order_marks_and_multibyte_characters(spark, model):
    key = "0123456789abcdef"
    texts = [f"\ufeff{key}\ufeff😀{key}\ufffe\0", key, f"{key}\ufeff", f"😀 {key}"]
    result_df = redact_secrets(
        create_documents_df(spark, enumerate(texts)), model, marker="§"
    ).orderBy("doc_id")
    assert [row.text for row in result_df.collect()] == [
        text.replace(key, "§") for text in texts
    ]


def test_each_rule_enforces_minimum_secret_length(spark, model):
    min_length_secrets = {
        "assign": "Token' :  \"a.b=c/d+e_f-",
        "access": "AKIA" + "A" * 14,
        "hex": "a" * 16,
    }
    texts = [
        *min_length_secrets.values(),
        *(text[:-1] for text in min_length_secrets.values()),
    ]
    findings = (
        scan_secrets(create_documents_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    kinds = [
        [span.kind for span in row.spans if span.kind in RULES] for row in findings
    ]
    assert kinds == [["assign"], ["access"], ["hex"], [], [], []]


def test_model_flags_unseen_keys_but_not_unseen_identifiers(spark, model):
    rng = random.Random(1)
    base32 = string.ascii_uppercase + "234567"
    base36 = string.ascii_lowercase + string.digits
    alphabets = [ALPHABET[:62], ALPHABET[:64], base32, base36]
    keys = [
        "".join(rng.choices(alphabets[n % 4], k=rng.randint(24, 44)))
        for n in range(400)
    ]
    rows = enumerate(f"see {value} here" for value in keys + IDENTIFIERS)
    flagged_ids = {
        row.doc_id
        for row in scan_secrets(create_documents_df(spark, rows), model).collect()
        if row.spans
    }
    assert [
        name
        for doc_id, name in enumerate(IDENTIFIERS, len(keys))
        if doc_id in flagged_ids
    ] == []
    assert len(flagged_ids) >= 0.97 * len(keys)


def test_model_learns_from_provided_labels(spark):
    def fit_model(*rows):
        return fit_randomness(
            create_test_df(spark, rows, sample=pa.string(), is_random=pa.bool_())
        )

    documents_df = create_documents_df(spark, [(1, "xy" * 10), (2, "x" * 20)])
    fitted_model = fit_model(
        ("xy" * 200, True), ("x" * 400, False), (None, True), ("", True), ("xy", None)
    )
    assert [
        row.doc_id
        for row in scan_secrets(documents_df, fitted_model).collect()
        if row.spans
    ] == [1]
    assert not any(fit_model(("xy" * 200, True)).ratios)


def test_empty_table(spark):
    assert scan_secrets(create_documents_df(spark, [])).collect() == []


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, model, small_archive):
    findings_df = scan_secrets(
        spark.read.parquet(f"{small_archive}/documents.parquet"), model
    )
    assert not re.search(
        "Python|Pandas|Arrow|Exchange",
        findings_df._jdf.queryExecution().executedPlan().toString(),
    )
