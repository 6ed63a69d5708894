"""Test secret scanning. All keys, tokens and passwords here are synthetic and grant no access."""

import base64
import hashlib
import json
import random
import re
import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from postflow.llm import queries
from postflow.llm.key_formats import detect_private_key
from postflow.llm.secret_scan import find_secrets, redact_secrets
from tests.helpers import to_multiset, get_physical_plan
from tests.llm.corpus import (
    collect_by_id,
    make_numbered_documents,
    edge_case_documents,
    generate_text,
)


def random_bytes(length):
    return random.Random(length).randbytes(length)


def der(tag, *parts):
    content = b"".join(parts)
    length = (
        bytes([len(content)])
        if len(content) < 128
        else b"\x82" + len(content).to_bytes(2)
    )
    return bytes([tag]) + length + content


def ssh_strings(*values):
    return b"".join(len(value).to_bytes(4) + value for value in values)


def pgp_integers(*lengths):
    return b"".join(
        (8 * length).to_bytes(2) + random_bytes(length) for length in lengths
    )


def pgp_packet(tag, body):
    return bytes([0x81 | tag << 2]) + len(body).to_bytes(2) + body


def key_store(bag_type):
    bag_id = der(6, bytes.fromhex("2a864886f70d010c0a01") + bytes([bag_type]))
    content = der(0xA0, der(4, der(0x30, bag_id, der(0xA0, der(4, random_bytes(90))))))
    return der(
        0x30,
        der(2, b"\3"),
        der(0x30, der(6, bytes.fromhex("2a864886f70d010701")), content),
    )


def b64(data):
    return base64.b64encode(data).decode()


def pem(data, line_break="\n"):
    lines = ["-----BEGIN KEY-----", *textwrap.wrap(b64(data), 64), "-----END KEY-----"]
    return line_break.join(lines)


def make_jwt(header, claims, signature):
    parts = json.dumps(header).encode(), json.dumps(claims).encode(), signature
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


CURVE = der(0x30, der(0x06, bytes.fromhex("2b6570")))
CIPHER = der(0x30, der(0x06, bytes.fromhex("2a864886f70d01050d")), der(0x30))
PGP_PUBLIC = b"\4" + random_bytes(4) + b"\1" + pgp_integers(128, 3)
KEYS = {
    "rsa_key": der(
        0x30, der(2, b"\0"), *[der(2, random_bytes(64 + size)) for size in range(8)]
    ),
    "dsa_key": der(
        0x30, der(2, b"\0"), *[der(2, random_bytes(20 + size)) for size in range(5)]
    ),
    "ec_key": der(
        0x30,
        der(2, b"\1"),
        der(4, random_bytes(32)),
        der(0xA0, der(6, random_bytes(8))),
    ),
    "pkcs8_key": der(0x30, der(2, b"\0"), CURVE, der(4, der(4, random_bytes(32)))),
    "encrypted_key": der(0x30, CIPHER, der(4, random_bytes(80))),
    "pkcs12_key": key_store(2),
    "pgp_key": pgp_packet(
        5, PGP_PUBLIC + b"\0" + pgp_integers(128, 64, 64, 64) + random_bytes(2)
    )
    + pgp_packet(13, b"Nobody")
    + pgp_packet(2, random_bytes(150)),
    "openssh_key": b"openssh-key-v1\0"
    + ssh_strings(b"none", b"none", b"")
    + (1).to_bytes(4)
    + ssh_strings(random_bytes(51), random_bytes(136)),
}


def find_secret_spans(spark, texts):
    """Return a list of (secret kind, matched text) pairs for each input text."""
    rows = collect_by_id(find_secrets(make_numbered_documents(spark, texts)))
    return [
        [(kind, text[start:end]) for kind, start, end in rows[doc_id].secrets]
        for doc_id, text in enumerate(texts)
    ]


def test_patterns_respect_min_length_case_and_match_order(spark):
    cases = {
        "😀 PassWord' : 'abcd1234 x": [("assign", "PassWord' : 'abcd1234")],
        "apikey=abc1234 paſſword=abcd1234 toKen=abcd1234": [],
        "token=secret=abcdefgh": [("assign", "token=secret=abcdefgh")],
        "token=secret abcdefgh token=secret: abcdefgh": [],
        f"AKIA{'Q' * 11} xAKIA{'Q' * 12}y": [("access", f"AKIA{'Q' * 12}")],
        f"{'a' * 31} é{'0' * 32}G": [("hex", "0" * 32)],
        f"secret={'f' * 32}": [("assign", f"secret={'f' * 32}"), ("hex", "f" * 32)],
    }
    assert find_secret_spans(spark, list(cases)) == list(cases.values())


@pytest.mark.parametrize("kind", KEYS)
def test_detects_keys_in_every_encoding(spark, kind):
    key = KEYS[kind]
    line_breaks = ("\n", "\r\n", "\n    ", "\\n", " ", "")
    pem_keys = [pem(key, line_break) for line_break in line_breaks]
    encoded_keys = [b64(key), key.hex().upper(), b64(pem(key).encode())]
    texts = [*pem_keys, *[f"é {value}\nprose follows" for value in encoded_keys]]
    pem_bodies = [
        line_break.join(textwrap.wrap(b64(key), 64)) for line_break in line_breaks
    ]
    actual = find_secret_spans(spark, texts)
    assert actual[:-1] == [[(kind, body)] for body in [*pem_bodies, *encoded_keys[:-1]]]
    assert [(name, span.startswith(encoded_keys[-1])) for name, span in actual[-1]] == [
        (kind, True)
    ]


def test_detects_all_keys_on_adjacent_lines(spark):
    key = b64(KEYS["pkcs8_key"])
    assert find_secret_spans(spark, [f"{b64(random_bytes(48))}\n{key}\n{key}"]) == [
        [("pkcs8_key", key)] * 2
    ]


def test_key_like_data_produces_no_false_positives(spark):
    negative_samples = [
        random_bytes(300),
        KEYS["rsa_key"][:-1],
        KEYS["openssh_key"][:-1],
        KEYS["pgp_key"][:300],
        pgp_packet(6, PGP_PUBLIC),
        pgp_packet(5, PGP_PUBLIC),
        key_store(3),
        der(0x30, CURVE, der(3, random_bytes(33))),
        der(
            0x30,
            der(2, b"\0"),
            der(0x30, der(6, b"\x2b"), b"\x05\x09"),
            der(4, random_bytes(34)),
        ),
        generate_text(1, 60).encode(),
    ]
    assert find_secret_spans(spark, [pem(sample) for sample in negative_samples]) == [
        []
    ] * len(negative_samples)


@pytest.mark.parametrize(
    ("header", "length"),
    [
        (b"\x94\x50", 80),
        (b"\xc5\x50", 80),
        (b"\xc5\xc5\xfb", 1_723),
        (b"\xc5\xff\0\0\1\0", 256),
    ],
)
def test_parses_pgp_packet_length_encodings(header, length):
    body = (
        b"\6"
        + random_bytes(4)
        + b"\x1b"
        + (32).to_bytes(4)
        + random_bytes(32)
        + b"\xfd"
    )
    packet = header + body.ljust(length, b"x")
    assert detect_private_key(packet + b"after") == ("pgp_key", len(packet))


def test_detects_credentials_in_encoded_text(spark):
    settings = b64(b"host = db.test\npassword = made-up-value\n")
    access_key = f"id: AKIA{'Q' * 16}".encode().hex().upper()
    digest = b64(hashlib.sha256().hexdigest().encode())
    actual = find_secret_spans(
        spark, [f"data: {value}." for value in (settings, access_key, digest)]
    )
    non_hex_spans = [[span for span in spans if span[0] != "hex"] for spans in actual]
    assert non_hex_spans == [
        [("encoded_assign", settings)],
        [("encoded_access", access_key)],
        [],
    ]


def test_jwt_requires_valid_header_claims_and_signature_length(spark):
    valid_token = make_jwt(
        {"alg": "HS256", "typ": "JWT"}, {"sub": "nobody"}, random_bytes(32)
    )
    invalid_tokens = [
        make_jwt({"alg": "HS256"}, {"sub": "nobody"}, random_bytes(31)),
        make_jwt({"alg": "none"}, {"sub": "nobody"}, random_bytes(32)),
        make_jwt({"alg": ["HS256"]}, {}, random_bytes(32)),
        make_jwt({"alg": "HS256"}, "no object", random_bytes(32)),
        "eyebrows_and_more.of.that",
    ]
    actual = find_secret_spans(spark, [f"Bearer {valid_token}.", *invalid_tokens])
    assert actual == [[("signed_token", valid_token)], *[[]] * len(invalid_tokens)]


@given(st.sampled_from(list(KEYS.values())), st.integers(0, 40), st.binary(max_size=6))
def test_parser_tolerates_corrupt_keys(key, offset, replacement):
    data = key[:offset] + replacement + key[offset + 1 :]
    assert (detect_private_key(data) or ("", 0))[1] <= len(data)


def test_redaction_merges_overlapping_spans_and_scans_long_text_fully(spark):
    long_text = generate_text(2, 50_000)
    texts = [f"😀 token={'a' * 40}, ok", f"{long_text} AKIA{'Z' * 16}", None]
    redacted = collect_by_id(redact_secrets(make_numbered_documents(spark, texts), "*"))
    assert [redacted[doc_id].text for doc_id in range(3)] == [
        "😀 *, ok",
        f"{long_text} *",
        None,
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    assert to_multiset(find_secrets(odd_docs).collect()) == to_multiset(
        (row[0], []) for row in edge_case_documents()
    )
    assert to_multiset(redact_secrets(odd_docs).collect()) == to_multiset(
        odd_docs.collect()
    )
    assert find_secrets(no_docs).isEmpty()


def test_query_matches_regex_reference(spark, usual_data, usual_docs):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
    ]
    patterns.append(("hex", "[0-9a-f]+", 0, 32))

    def build_expected_row(doc):
        spans = sorted(
            (match.start(), order, f"{kind}:{match.start()}:{match.end()}")
            for order, (kind, pattern, group, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, doc["text"])
            if len(match[group]) >= min_length
        )
        serialized_spans = ",".join(span[2] for span in spans)
        counts = [serialized_spans.count(kind) for kind, *_ in patterns]
        return (
            doc["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    result = queries.secret_scan(spark, usual_data)
    assert to_multiset(result.collect()) == to_multiset(
        map(build_expected_row, usual_docs)
    )
    assert (
        "Exchange" not in get_physical_plan(result)
        and get_physical_plan(result).count("ArrowEvalPython") == 1
    )
