"""Tests for secret scanning, checking patterns against regexes and structural validation against malformed input.

All keys and tokens are synthetic and built from random bytes. They have a valid format but are not real credentials.
"""

import base64
import random
import re
import textwrap

import pyarrow as pa
import pytest

from swellmark.llm import secret_scan
from swellmark.llm.key_structures import private_key_kind
from swellmark.llm.queries import secret_report
from swellmark.llm.secret_scan import PATTERN_KINDS, find_secrets
from tests.llm.support import (
    collect_ordered_by_doc_id,
    create_docs_df,
    span_summary,
    with_conflicting_columns,
)
from tests.support import collect_rows

random_bytes = random.Random(0).randbytes


def encode_der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def encode_ssh_strings(*strings):
    return b"".join(len(string).to_bytes(4) + string for string in strings)


def encoded(data):
    return base64.b64encode(data).decode()


def make_jwt(header, n_signature_bytes):
    parts = (header, b'{"sub":"nobody"}', random_bytes(n_signature_bytes))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


ALGORITHM = encode_der(0x30, encode_der(6, random_bytes(9)), encode_der(5))
SSH_PRIVATE = (
    b"samesame"
    + encode_ssh_strings(b"ssh-ed25519", random_bytes(32), random_bytes(64), b"")
).ljust(136, b"\1")
SSH_PAIR = encode_ssh_strings(b"ssh-ed25519", random_bytes(32)), SSH_PRIVATE
KEYS = {
    "rsa_private_key": encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, random_bytes(65)) for _ in range(8))
    ),
    "ec_private_key": encode_der(
        0x30,
        encode_der(2, b"\1"),
        encode_der(4, random_bytes(32)),
        encode_der(0xA0, encode_der(6, random_bytes(8))),
    ),
    "pkcs8_private_key": encode_der(
        0x30, encode_der(2, b"\0"), ALGORITHM, encode_der(4, random_bytes(300))
    ),
    "encrypted_private_key": encode_der(
        0x30,
        encode_der(
            0x30,
            encode_der(6, random_bytes(9)),
            encode_der(0x30, encode_der(4, random_bytes(8))),
        ),
        encode_der(4, random_bytes(200)),
    ),
    "openssh_private_key": b"openssh-key-v1\0"
    + encode_ssh_strings(b"none", b"none", b"")
    + b"\0\0\0\1"
    + encode_ssh_strings(*SSH_PAIR),
}


def find_validated_secrets(spark, texts):
    results = zip(
        texts,
        collect_ordered_by_doc_id(find_secrets(create_docs_df(spark, texts)), "spans"),
    )
    return [
        [
            (kind, text[start:end])
            for kind, start, end in spans
            if kind not in PATTERN_KINDS
        ]
        for text, spans in results
    ]


@pytest.mark.parametrize(
    "spell",
    [
        encoded,
        lambda key: "\r\n  ".join(textwrap.wrap(encoded(key), 64)),
        lambda key: "\\n".join(textwrap.wrap(encoded(key), 64)),
        bytes.hex,
        lambda key: key.hex(":").upper(),
    ],
)
def test_detects_exact_key_spans_in_every_encoding(spark, spell):
    texts = [f"😀 My key\\n{spell(key)}\nand more words" for key in KEYS.values()]
    assert find_validated_secrets(spark, texts) == [
        [(kind, spell(key))] for kind, key in KEYS.items()
    ]


def test_ignores_public_truncated_and_corrupted_keys(spark):
    key = KEYS["rsa_private_key"]
    non_secrets = [
        encode_der(0x30, ALGORITHM, encode_der(3, random_bytes(270))),
        key[:-9],
        key[:8] + b"\x40" + key[9:],
    ]
    non_secrets += [b"\x30\x82" + random_bytes(500), b"\x30\x7f" * 40]
    non_secrets += [KEYS["openssh_private_key"].replace(b"samesame", b"samediff")]
    assert find_validated_secrets(
        spark, [f"{encoded(data)}." for data in non_secrets]
    ) == [[]] * len(non_secrets)


def test_false_positives_are_rejected_before_full_parsing(monkeypatch):
    parser_calls = []
    monkeypatch.setattr(
        secret_scan,
        "private_key_kind",
        lambda data: parser_calls.append(1) or private_key_kind(data),
    )
    false_positives = (
        "MAabcdefghijklmnopqrstuvw 30AA00BB11CC22DD33EE44FF5566778899\n" * 1000
    )
    (spans,) = secret_scan._scan_texts(
        pa.array([false_positives + encoded(KEYS["ec_private_key"])])
    )
    assert ([span[:2] for span in spans], len(parser_calls)) == (
        [("ec_private_key", len(false_positives))],
        1,
    )


def test_jwt_requires_valid_header_matching_signature_length(spark):
    valid_tokens = [
        make_jwt(b'{"alg":"HS256","typ":"JWT"}', 32),
        make_jwt(b'{ "alg": "RS256" }', 256),
    ]
    invalid_tokens = [
        make_jwt(b'{"alg":"HS512"}', 32),
        make_jwt(b'{"alg":"none"}', 32),
        make_jwt(b'{"alg":"HS256"', 32),
    ]
    detected = find_validated_secrets(
        spark,
        [
            f"Bearer environment_name.{token} sent"
            for token in valid_tokens + invalid_tokens
        ],
    )
    assert detected == [[("signed_token", token)] for token in valid_tokens] + [[]] * 3


def test_parser_handles_fuzzed_keys():
    rng = random.Random(0)
    for _ in range(5000):
        key = bytearray(rng.choice(list(KEYS.values())))
        key[rng.randrange(40)] = rng.randrange(256)
        assert (private_key_kind(bytes(key)) or ("", 0))[1] <= len(key)


def test_handles_nulls_duplicates_and_extra_columns(spark):
    docs_df = with_conflicting_columns(create_docs_df(spark, [None, "0" * 16]))
    assert collect_ordered_by_doc_id(find_secrets(docs_df.union(docs_df)), "spans") == [
        [],
        [],
        [("hex", 0, 16)],
        [("hex", 0, 16)],
    ]


def test_report_matches_reference_regexes(spark, corpus_dir, documents):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }

    def find_spans(text, pattern, group, min_length):
        return [
            match.span()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]

    expected = {
        d["doc_id"]: span_summary(
            {k: find_spans(d["text"], *rule) for k, rule in rules.items()}
        )
        for d in documents
    }
    assert {
        row[0]: row[1:5] for row in collect_rows(secret_report(spark, corpus_dir))
    } == expected
