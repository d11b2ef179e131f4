"""Test the secret scanner against reference regexes and check its accuracy on injected keys. All credentials are fake."""

import hashlib
import random
import re
import string
import time

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    create_df,
    with_conflicting_columns,
)
from tests.support import arrow_table, assert_rows_equal, collect_sorted_rows
from tidebook.llm.novelty import IdentifierDictionary
from tidebook.llm.queries import read_table, secret_spans
from tidebook.llm.secret_scan import (
    find_secrets,
    fit_identifier_dictionary,
    redact_secrets,
    scan_secrets,
)

DEFAULT_DICTIONARY = IdentifierDictionary.of()
FAKE_SECRET = "q7Zx0Kv9Jw3Hq8Zy1Bk5Xj2W"

REFERENCE_PATTERNS = (
    (
        "assign",
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 20),
    ("hex", "([0-9a-f]+)", 24),
)

SENSITIVE_CONTEXTS = [
    'signing_key = "{}"',
    "export SERVICE_CREDENTIALS={}\n",
    "headers['X-Auth'] = b'{}'",
    'settings.put("session_salt", "{}");',
    "<PrivateKey>{}</PrivateKey>",
    "Authorization: Bearer {}",
    "postgres://app:{}@db.example/main",
    "deploy --access-key {} --verbose",
    "The passphrase is {}. Keep it safe.",
]
HARMLESS_VALUES = """
    your_api_key_here REPLACE_WITH_YOUR_TOKEN xxxxxxxxxxxxxxxxxxxxxxxx changeme-changeme 0123456789abcdef
    00000000-0000-0000-0000-000000000000 loadSettingsFromEnvironment self.connection.default_provider
    internationalization abcdefghijklmnopqrstuvwxyz request.headers.authorization insert-secret-value-here
""".split()


def find_novel_values(
    texts: list[str], dictionary: IdentifierDictionary = DEFAULT_DICTIONARY
) -> list[list[str]]:
    detections = zip(texts, find_secrets(pa.array(texts), dictionary))
    return [
        [text[start:end] for kind, start, end, _ in spans if kind == "novel"]
        for text, spans in detections
    ]


def build_reference_report(doc_id: int | None, text: str | None) -> tuple:
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, pattern, min_length) in enumerate(REFERENCE_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, kind, end in spans
    )
    counts = (
        sum(span[1] == pattern_index for span in spans) for pattern_index in range(3)
    )
    return (
        doc_id,
        *counts,
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def assert_matches_reference_patterns(spark, input_dir: str) -> list[tuple]:
    report = collect_sorted_rows(secret_spans(spark, input_dir))
    without_novel = [
        (*row[:5], ",".join(re.findall(r"(?:assign|access|hex):\d+:\d+", row[5])))
        for row in report
    ]
    doc_rows = collect_sorted_rows(
        read_table(spark, input_dir, "documents").select("doc_id", "text")
    )
    assert_rows_equal(without_novel, [build_reference_report(*row) for row in doc_rows])
    return report


def test_pattern_spans_match_reference_on_fuzzed_texts(spark, lake):
    rng = random.Random(12)
    fragments = "token TOKEN ſecret toKen api_key apikey passwd = = : ' \""
    fragments += " AKIA AKIA0123456789 ABCDEF abc 0123456789ab é 🙂 -"
    fuzzed = [
        "".join(rng.choices([*fragments.split(), " ", "\n"], k=40)) for _ in range(1500)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed,
        "token=token: abcdefg",
        "🙂 " * 600_000 + f"secret={FAKE_SECRET}",
    ]
    rows = [*enumerate(texts), (None, fuzzed[0]), (20, fuzzed[10]), (20, fuzzed[10])]
    lake.land(
        "documents",
        arrow_table(DOCUMENT_SCHEMA, [{"doc_id": i, "text": text} for i, text in rows]),
    )
    report = assert_matches_reference_patterns(spark, lake.folder)
    assert all(sum(row[column] for row in report) > 20 for column in (1, 2, 3))


def test_assignment_span_starts_at_name_in_report_and_at_value_in_scan(spark, lake):
    # These are fake test credentials.
    cases = {
        "password=short": "",
        "🙂 db_Passwd' : 'abcdef'": "assign:5:22",
        f"token={'a' * 24} AKIA{'A' * 16}": "assign:0:30,hex:6:30,access:31:51",
        f"{'0' * 23}apikey=abcdef": "hex:0:24,assign:23:36",
    }
    lake.land(
        "documents",
        arrow_table(
            DOCUMENT_SCHEMA,
            [{"doc_id": i, "text": text} for i, text in enumerate(cases)],
        ),
    )
    expected = [
        (i, spans, hashlib.sha256(spans.encode()).hexdigest())
        for i, spans in enumerate(cases.values())
    ]
    assert_rows_equal(
        secret_spans(spark, lake.folder).select("doc_id", "spans", "base_sha256"),
        expected,
    )

    detections = zip(cases, find_secrets(pa.array(list(cases)), DEFAULT_DICTIONARY))
    values = [
        text[start:end]
        for text, spans in detections
        for kind, start, end, _ in spans
        if kind == "assign"
    ]
    assert values == ["abcdef", "a" * 24, "abcdef"]


def test_full_table_matches_reference_and_flags_only_keys_as_novel(
    spark, large_data_dir
):
    report = assert_matches_reference_patterns(spark, large_data_dir)
    assert [row[-1] for row in report] == [row[1] for row in report]


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [
        (string.hexdigits[:16], 16),
        (string.ascii_letters + string.digits, 24),
        (None, 300),
    ],
)
def test_flags_random_keys_in_sensitive_contexts_as_novel(alphabet, length):
    rng, alphabet = (
        random.Random(length),
        alphabet or string.ascii_letters + string.digits + "-_",
    )
    keys = ["".join(rng.choices(alphabet, k=length)) for _ in range(40)]
    for context in SENSITIVE_CONTEXTS:
        detected = find_novel_values(
            [
                f"def connect(host):\n    {context.format(key)}\n    return host\n"
                for key in keys
            ]
        )
        assert (
            sum(values == [key] for values, key in zip(detected, keys)) >= 37
        ), context


def test_ignores_identifiers_placeholders_and_keys_outside_sensitive_contexts():
    harmless_texts = [
        context.format(value)
        for context in SENSITIVE_CONTEXTS
        for value in HARMLESS_VALUES
    ]
    assert [
        values
        for values in find_novel_values(
            [*harmless_texts, f"The parcel {FAKE_SECRET} has left."]
        )
        if values
    ] == []


def test_detects_pem_and_prefixed_keys_without_sensitive_name():
    body = "\n".join(
        "".join(random.Random(n).choices(string.ascii_letters + string.digits, k=64))
        for n in range(9)
    )
    texts = [
        f"-----BEGIN PRIVATE KEY-----\n{body}\n-----END PRIVATE KEY-----",
        f"Use ghp_{FAKE_SECRET} to clone.",
    ]
    assert find_novel_values(texts) == [[body], [f"ghp_{FAKE_SECRET}"]]


def test_surrounding_code_suppresses_identifiers_but_not_repeated_keys():
    snippet = "cache_key = xq9_zk7_jv4_qw8_left"
    assert find_novel_values([snippet, f"xq9_zk7_jv4_qw8_right = 1\n{snippet}"]) == [
        [snippet.split()[-1]],
        [],
    ]
    assert find_novel_values([f'auth = "{FAKE_SECRET}"\n' * 60]) == [[FAKE_SECRET] * 60]


def test_dictionary_learns_corpus_identifiers_but_not_leaked_keys(spark):
    snippet = "cache_key = xyzzyqux_jazzbuzz_quixvox"
    leak = f'auth = "{FAKE_SECRET}"'
    corpus_df = documents(
        spark, ["getXyzzyqux(JAZZBUZZ_LIMIT, new_quixvox)", None, *[leak] * 50]
    )
    dictionary = fit_identifier_dictionary(corpus_df)
    assert find_novel_values([snippet]) != [[]] and find_novel_values(
        [snippet, leak], dictionary
    ) == [[], [FAKE_SECRET]]
    assert fit_identifier_dictionary(documents(spark, [])) == DEFAULT_DICTIONARY


@pytest.mark.parametrize(
    "piece",
    ["token", "key=", "-", "://a:", "key ", "sk-", "key='", " ", "PRIVATE KEY-----\n"],
)
def test_scans_long_repetitive_text_in_linear_time(piece):
    start_time = time.process_time()
    find_secrets(
        pa.array(["token" + piece * (300_000 // len(piece))]), DEFAULT_DICTIONARY
    )
    assert time.process_time() - start_time < 5


def test_redaction_masks_overlapping_spans_once_and_preserves_other_text(spark):
    texts = [*EDGE_CASE_TEXTS, f"é token = '{'0a9f' * 7}', auth: {FAKE_SECRET}."]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, [*enumerate(texts), (None, None)])
    )
    redacted_df = redact_secrets(docs_df, DEFAULT_DICTIONARY, mask="*")
    expected = [
        *enumerate(EDGE_CASE_TEXTS),
        (len(EDGE_CASE_TEXTS), "é token = '*', auth: *."),
        (None, None),
    ]
    assert_rows_equal(redacted_df.select("doc_id", "text"), expected)
    for result_df in (redacted_df, scan_secrets(docs_df, DEFAULT_DICTIONARY)):
        assert_preserves_conflicting_columns(result_df)
    assert scan_secrets(documents(spark, []), DEFAULT_DICTIONARY).count() == 0
