"""Detection and redaction of credentials and account numbers in text.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regex is evaluated only where
one of its keywords starts, and each match must then pass the rule's validator: a minimum length, or
the checksum embedded in the secret's format.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tillhouse.llm.rows import texts

Span = tuple[str, int, int]

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)

# The Base62 and Bech32 alphabets, and the Bech32 checksum generator (BIP 173).
_BASE62_ALPHABET = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BECH32_ALPHABET = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# Keyword search is case-insensitive and maps every hex digit to 0, so one keyword matches any hex run.
_NORMALIZATION_TABLE = re.sub(b"[0-9a-f]", b"0", bytes(range(256)).lower())


@dataclass(frozen=True)
class SecretRule:
    """A detection rule. Every match of ``pattern`` must start with one of the ASCII ``keywords``, ignoring case."""

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    is_valid: Callable[[re.Match], bool] = bool


def _has_crc32(match: re.Match) -> bool:
    """Check that the last six characters are the Base62-encoded CRC-32 of the random part."""
    checksum = sum(
        _BASE62_ALPHABET.index(digit) * 62**position
        for position, digit in enumerate(reversed(match["check"]))
    )
    return checksum == zlib.crc32(match["random"].encode())


def _has_bech32_checksum(match: re.Match) -> bool:
    prefix, _, data = match[0].lower().rpartition("1")
    remainder = 1
    for value in [
        *(ord(c) >> 5 for c in prefix),
        0,
        *(ord(c) & 31 for c in prefix),
        *map(_BECH32_ALPHABET.index, data),
    ]:
        high_bits = remainder >> 25
        remainder = (remainder & 0x1FFFFFF) << 5 ^ value
        for bit, term in enumerate(_BECH32_GENERATOR):
            remainder ^= term * (high_bits >> bit & 1)
    return remainder == 1


def _has_luhn_digit(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match["number"]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _has_mod97_digits(match: re.Match) -> bool:
    number = match["number"].replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in number[4:] + number[:4]))
        % 97
        == 1
    )


SHAPE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match[2]) >= 6,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 20
    ),
    SecretRule("hex", ("0" * 24,), r"[0-9a-f]{24,}"),
)

_CRC32_TOKEN_PATTERN = r"_(?P<random>[0-9A-Za-z]{30})(?P<check>[0-9A-Za-z]{6})\b"

CHECKSUM_RULES = (
    SecretRule(
        "github_token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        rf"\bgh[pousr]{_CRC32_TOKEN_PATTERN}",
        _has_crc32,
    ),
    SecretRule("npm_token", ("npm_",), rf"\bnpm{_CRC32_TOKEN_PATTERN}", _has_crc32),
    SecretRule(
        "age_key",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{_BECH32_ALPHABET.upper()}]{{58}}\b",
        _has_bech32_checksum,
    ),
    SecretRule(
        "card",
        ("card", "visa", "amex"),
        r"(?i)(card|visa|amex)[^0-9\n]{0,16}(?P<number>[2-6]\d{12,18}|[2-6]\d{3}([ -]\d{4,6}){2,3})\b",
        _has_luhn_digit,
    ),
    SecretRule(
        "iban",
        ("iban",),
        r"(?i:iban)\W{0,4}(?P<number>[A-Z]{2}\d{2}( ?[A-Z0-9]{4}){2,7}( ?\d[A-Z0-9]{0,2})?)\b",
        _has_mod97_digits,
    ),
)

RULES = SHAPE_RULES + CHECKSUM_RULES


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans`` (``kind``, ``start``, ``end``), ordered by start, then rule.

    A span covers the full match, including the keyword, as code point offsets with an exclusive end.
    Matches of one rule are leftmost and non-overlapping, and a match that fails validation still
    consumes its text. Spans from different rules may overlap.

    A null or empty text has no spans, and long texts are not truncated. Each input row yields one
    output row, even if its id is null or duplicated. No shuffle is required.
    """
    return texts(docs).select(
        "doc_id", _scan(rules, _SPANS_TYPE, lambda _, spans: spans).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret in ``text`` with ``mask``, merging overlapping spans. Nulls are preserved."""

    def mask_spans(text: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for _, start, end in spans:
            if start >= cursor:
                parts.append(text[cursor:start])
            cursor = max(cursor, end)
        return mask.join([*parts, text[cursor:]])

    return docs.withColumn("text", _scan(rules, pa.string(), mask_spans))


def _scan(
    rules: Sequence[SecretRule],
    return_type: pa.DataType,
    build_result: Callable[[str, list[Span]], object],
) -> Column:
    """Return a column that applies ``build_result`` to each non-null ``text`` and its detected spans."""

    @arrow_udf(
        "array<struct<kind: string, start: int, end: int>>"
        if return_type == _SPANS_TYPE
        else "string"
    )
    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(rules)
        for batch in batches:
            values = (text.as_py() for text in batch)
            yield pa.array(
                (
                    None if text is None else build_result(text, scanner.spans(text))
                    for text in values
                ),
                return_type,
            )

    return scan_batches(make_valid_utf8("text"))


def _normalize_for_keyword_search(text: str) -> str:
    """Normalize text for keyword search, keeping one character per code point to preserve offsets."""
    return (
        text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode("ascii")
    )


class _Scanner:
    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._keywords = ahocorasick.Automaton()
        for rule_index, rule in enumerate(rules):
            for keyword in map(_normalize_for_keyword_search, rule.keywords):
                self._keywords.add_word(
                    keyword,
                    [*self._keywords.get(keyword, []), (len(keyword), rule_index)],
                )
        self._keywords.make_automaton()

    def spans(self, text: str) -> list[Span]:
        hits = self._keywords.iter(_normalize_for_keyword_search(text))
        spans = []
        last_match_ends = [0] * len(self._rules)
        for start, rule_index in sorted(
            (end_index + 1 - length, rule_index)
            for end_index, entries in hits
            for length, rule_index in entries
        ):
            if start >= last_match_ends[rule_index] and (
                match := self._patterns[rule_index].match(text, start)
            ):
                last_match_ends[rule_index] = match.end()
                if self._rules[rule_index].is_valid(match):
                    spans.append((self._rules[rule_index].kind, start, match.end()))
        return spans
