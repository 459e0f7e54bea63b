"""Secret detection using a keyword prefilter, anchored patterns and embedded checksums.

A single Aho-Corasick pass over each text finds the candidate start offsets for every rule. A rule's pattern is tried
only at those offsets, and credentials with a checksum are reported only if it is valid. No shuffle is required.
"""

import hashlib
import heapq
import re
import string
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metrogauge.llm.batches import iter_strings
from metrogauge.llm.documents import text_or_empty
from metrogauge.session import register_module_by_value

register_module_by_value(__name__)

# Encoding alphabets and the Bech32 checksum generator (BIP 173).
_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
_BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# The prefilter is case-insensitive and maps every hex digit to 0, so a run of digits can also be a keyword.
_KEYWORD_NORMALIZATION_TABLE = bytes(
    ord("0") if chr(byte) in string.hexdigits else byte
    for byte in bytes(range(256)).lower()
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** exponent
        for exponent, digit in enumerate(reversed(digits))
    )


def crc32_holds(token: str) -> bool:
    """Check that the last 6 characters are the Base62-encoded CRC-32 of the preceding 30."""
    return zlib.crc32(token[-36:-6].encode()) == _decode_base_n(token[-6:], _BASE62)


def base58check_holds(token: str) -> bool:
    """Check that the last 4 decoded bytes match the first 4 bytes of the payload's double SHA-256."""
    value = _decode_base_n(token, _BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def bech32_holds(token: str) -> bool:
    prefix, _, data = token.lower().rpartition("1")
    remainder = 1
    for value in (
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(_BECH32.index, data),
    ):
        overflow = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 | value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (overflow >> bit & 1)
    return remainder == 1


def luhn_holds(token: str) -> bool:
    digits = [int(c) for c in reversed(token) if c.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. Every valid match must start with one of the ``keywords``.

    Keywords are case-insensitive, and a hex digit in a keyword matches any hex digit.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    # Minimum length of the secret: the pattern's last capture group, or the whole match if there are no groups.
    min_length: int = 0
    checksum: Callable[[str], bool] | None = None

    def accepts(self, match: re.Match) -> bool:
        secret = match[match.re.groups]
        return len(secret) >= self.min_length and (
            self.checksum is None or self.checksum(secret)
        )


GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
)

CHECKSUM_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[A-Za-z0-9]{36}",
        checksum=crc32_holds,
    ),
    Rule("npm", ("npm_",), r"npm_[A-Za-z0-9]{36}", checksum=crc32_holds),
    Rule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"[xyz]prv[{_BASE58}]{{107}}",
        checksum=base58check_holds,
    ),
    Rule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{_BECH32.upper()}]{{58}}",
        checksum=bech32_holds,
    ),
    Rule(
        "card",
        ("0" * 15, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"\b(?<!\d\.)(?:3[47]\d{13}|[2456]\d{3}(?:\d{12}|(?: \d{4}){3}|(?:-\d{4}){3}))\b",
        checksum=luhn_holds,
    ),
)

RULES = GENERIC_RULES + CHECKSUM_RULES


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``: ``kind``, ``start`` and exclusive ``end``, in code points.

    Each rule finds leftmost, non-overlapping matches. A match that fails validation is dropped but still consumes
    its characters. Spans from different rules may overlap; they are sorted by start and then by rule.

    Texts are scanned in full, and null or empty text has no secrets. Ids are passed through, so duplicate rows produce
    duplicate results. Other columns are ignored, and empty input returns no rows.
    """

    @F.arrow_udf("array<struct<kind string, start bigint, end bigint>>")
    def scan_for_secrets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = SecretScanner(rules)
        for texts in batches:
            yield pa.array(
                [scanner.spans(text) for text in iter_strings(texts)], _SPANS_TYPE
            )

    return docs.select(
        F.col(id_col).alias("doc_id"),
        scan_for_secrets(text_or_empty(text_col)).alias("secrets"),
    )


def _normalize_for_keywords(text: str) -> str:
    # Each non-ASCII character becomes a single question mark, which preserves code point offsets.
    return (
        text.encode("ascii", "replace")
        .translate(_KEYWORD_NORMALIZATION_TABLE)
        .decode("ascii")
    )


class SecretScanner:
    """Applies the detection rules to one text at a time."""

    def __init__(self, rules: Sequence[Rule]):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rules_by_keyword = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[_normalize_for_keywords(keyword)].append(rule_index)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_indices))
        self._automaton.make_automaton()
        self._longest = max(map(len, rules_by_keyword))

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        spans = []
        last_match_ends = [0] * len(self._rules)
        for start, rule_index in self._starts(text):
            if start >= last_match_ends[rule_index] and (
                match := self._patterns[rule_index].match(text, start)
            ):
                last_match_ends[rule_index] = match.end()
                if self._rules[rule_index].accepts(match):
                    spans.append((self._rules[rule_index].kind, start, match.end()))
        return spans

    def _starts(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield sorted (start, rule index) keyword hits. Hits arrive by end offset, so only recent ones are buffered."""
        pending_hits = []
        for end_index, (length, rule_indices) in self._automaton.iter(
            _normalize_for_keywords(text)
        ):
            while pending_hits and pending_hits[0][0] <= end_index - self._longest:
                yield heapq.heappop(pending_hits)
            for rule_index in rule_indices:
                heapq.heappush(pending_hits, (end_index + 1 - length, rule_index))
        yield from sorted(pending_hits)
