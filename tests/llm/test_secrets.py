"""Tests for secret scanning. All credentials and card numbers are fake and grant no access."""

import hashlib
import random
import re
import string
import tracemalloc
import zlib

from metrogauge.llm.secrets import RULES, SecretScanner, bech32_holds, find_secrets
from tests.llm.corpus import documents, generate_text
from tests.support import rows_of


def encode_base_n(value, alphabet, width):
    return "".join(
        alphabet[value // len(alphabet) ** position % len(alphabet)]
        for position in reversed(range(width))
    )


def make_crc32_token(prefix):
    body = "MadeUpForTheTest".ljust(30, "x")
    base62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return prefix + body + encode_base_n(zlib.crc32(body.encode()), base62, 6)


def make_wallet_key():
    data = bytes.fromhex("0488ade4") + bytes(74)
    data += hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    base58 = re.sub(
        "[0OIl]", "", string.digits + string.ascii_uppercase + string.ascii_lowercase
    )
    return encode_base_n(int.from_bytes(data), base58, 111)


def scan_without_prefilter(text):
    """Return the spans found by applying every rule to the full text, without a prefilter."""
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if rule.accepts(match)
    ]
    return [
        (RULES[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


def collect_secret_spans(spark, texts):
    secrets_df = find_secrets(documents(spark, list(enumerate(texts))))
    return [[tuple(span) for span in spans] for _, spans in rows_of(secrets_df)]


def test_generic_rules_return_expected_spans(spark):
    texts = [
        '😀é PassWord\' = "hunter22"',
        "token=abc secret:abcde",
        "api_key=" + "ab" * 12,
        "AKIA" + "Z" * 15 + " xAKIA" + "Z" * 16,
        "ſecret=abcdef toKen=abcdef " + "a" * 23 + "A" + "a" * 23,
        "secret=token=abcdef",
    ]
    assert collect_secret_spans(spark, texts) == [
        [("assign", 3, 24)],
        [],
        [("assign", 0, 32), ("hex", 8, 32)],
        [("access", 21, 41)],
        [],
        [("assign", 0, 19)],
    ]


def test_detection_requires_valid_checksum(spark):
    valid = [
        make_crc32_token("ghp_"),
        make_crc32_token("npm_"),
        make_wallet_key(),
        "4111 1111 1111 1111",
    ]
    corrupted = [token[:-1] + ("3" if token.endswith("2") else "2") for token in valid]
    expected = [
        [(kind, 0, len(token))]
        for kind, token in zip(["github", "npm", "wallet", "card"], valid)
    ]
    assert collect_secret_spans(spark, valid + corrupted) == expected + [[]] * 4


def test_bech32_matches_published_test_vectors():
    assert bech32_holds("A12UEL5L")
    assert bech32_holds("abcdef1qpzry9x8gf2tvdw0s3jn54khce6mua7lmqqqxw")
    assert not bech32_holds("A12UEL5X")


def test_prefilter_has_no_false_negatives(spark):
    rng = random.Random(4)
    fragments = [
        "token",
        "APIKEY",
        "api_key",
        "passwd",
        "password",
        "secreT",
        "AKIA",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "é",
        "😀",
    ]
    fragments += [
        "0123456789ab",
        "ABCDEF0123",
        "deadbeef" * 2,
        "Z9",
        "x",
        "4111111111111111",
        make_crc32_token("ghs_"),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += [None, generate_text(1, 200_000) + " secret: at-the-very-end"]
    expected = [scan_without_prefilter(text) for text in texts]
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
        "card",
        "github",
    }
    assert collect_secret_spans(spark, texts) == expected


def test_handles_duplicate_rows_and_empty_input(spark):
    secrets_df = find_secrets(documents(spark, [(None, None), (None, None), (1, "")]))
    assert rows_of(secrets_df) == [(None, []), (None, []), (1, [])]
    assert find_secrets(documents(spark, [])).count() == 0


def test_peak_memory_is_bounded_when_every_position_matches():
    scanner = SecretScanner(RULES)
    text = "a" * 100_000
    tracemalloc.start()
    try:
        spans = scanner.spans(text)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert spans == [("hex", 0, len(text))]
    assert peak_bytes < 10 * len(text)
