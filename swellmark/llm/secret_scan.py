"""Secret detection using regexes for common credentials and structural validation for keys and tokens.

Base64 and hex candidates are decoded and parsed, and reported only if the bytes form a private key or a
signed token. This detects keys that lack a ``BEGIN`` header, are line-wrapped or are embedded in a JSON
string, while ignoring certificates, images and placeholders. No shuffle is required.
"""

import base64
import re
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from swellmark.llm.batches import SPANS, Span, map_texts
from swellmark.llm.key_structures import (
    is_signed_token,
    is_private_key_prefix,
    private_key_kind,
)

PATTERN_KINDS = ("assign", "access", "hex")
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_CHARS = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_RUN = "[0-9a-f]{16,}"

# In base64 a JSON object begins with "e", a DER sequence with "M" and an OpenSSH key with "b3Bl";
# in hexadecimal the last two begin with "30" and "6f".
JWT = r"(e[A-Za-z0-9_-]{14,})\.[A-Za-z0-9_-]*\.([A-Za-z0-9_-]{43,})"
BASE64_KEY = "(?:M[A-I]|b3Bl)[A-Za-z0-9+/]{20}"
HEX_KEY = "(?:30|6[Ff])(?::?[0-9A-Fa-f]{2}){12}"
# Separators allowed within a line-wrapped key: whitespace or escaped line breaks.
LINE_WRAP = r"\s|\\[nr]"
# A 16,384-bit RSA key takes 28,000 characters as colon-separated hex.
MAX_KEY_CHARS = 65_536


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the ``kind, start, end`` of every secret detected in ``text``.

    ``assign`` covers a full assignment of 12 or more characters to a password, secret, token or API key,
    ``access`` a cloud access key ID, and ``hex`` 16 or more consecutive hex digits. The structurally
    validated kinds are ``signed_token`` and the private key types. Spans of different kinds may overlap;
    they are sorted by start offset, with ties in the order above. Null or empty text yields no spans,
    and duplicate rows are preserved.
    """
    return map_texts(docs, "spans", _scan_texts, SPANS)


def _scan_texts(texts: pa.Array) -> list[list[Span]]:
    prefilter_pattern = "|".join(
        [ASSIGNMENT, ACCESS_KEY, HEX_RUN, JWT, BASE64_KEY, HEX_KEY]
    )
    candidates = pc.if_else(
        pc.match_substring_regex(texts, prefilter_pattern), texts, ""
    )
    return [
        sorted(_find_secret_spans(text), key=lambda span: span.start) if text else []
        for text in candidates.to_pylist()
    ]


def _find_secret_spans(text: str) -> Iterator[Span]:
    for kind, pattern in zip(PATTERN_KINDS, (ASSIGNMENT, ACCESS_KEY, HEX_RUN)):
        for match in re.finditer(pattern, text, re.ASCII):
            if kind != "assign" or len(match[1]) >= MIN_ASSIGNED_CHARS:
                yield Span(kind, *match.span())
    for match in re.finditer(f"(?<![A-Za-z0-9_-])(?={JWT})", text):
        if is_signed_token(_decode_base64(match[1]), _decode_base64(match[2])):
            yield Span("signed_token", match.start(), match.end(2))
    yield from _find_private_keys(
        text, BASE64_KEY, "[A-Za-z0-9+/]", LINE_WRAP, 6, _decode_base64
    )
    yield from _find_private_keys(
        text, HEX_KEY, "[0-9A-Fa-f]", f":|{LINE_WRAP}", 4, _decode_hex
    )


def _find_private_keys(
    text: str,
    prefix: str,
    digit: str,
    separator: str,
    bits_per_digit: int,
    decode: Callable[[str], bytes],
) -> Iterator[Span]:
    """Yield private key spans for one encoding, using each key's length fields to find its end offset."""
    payload_regex = re.compile(f"(?:{digit}++|{separator})++")
    digit_regex = re.compile(f"(?:{separator})*+{digit}={{0,2}}")
    end = 0
    for candidate in re.finditer(rf"(?:(?<!{digit})|(?<=\\[nr])){prefix}", text):
        start = candidate.start()
        if start < end or not is_private_key_prefix(
            decode(re.sub(separator, "", candidate[0]))
        ):
            continue
        key_info = private_key_kind(
            decode(
                re.sub(
                    separator,
                    "",
                    payload_regex.match(text, start, start + MAX_KEY_CHARS)[0],
                )
            )
        )
        if key_info:
            kind, n_bytes = key_info
            end = next(
                islice(
                    digit_regex.finditer(text, start),
                    (8 * n_bytes - 1) // bits_per_digit,
                    None,
                )
            ).end()
            yield Span(kind, start, end)


def _decode_base64(digits: str) -> bytes:
    return base64.urlsafe_b64decode(
        (digits[:-1] if len(digits) % 4 == 1 else digits) + "=="
    )


def _decode_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])
