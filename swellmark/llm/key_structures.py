"""Structural validation of decoded private keys and signed tokens.

Certificates and public keys are not secrets, so they are deliberately not matched.
"""

import json
import re

# DER tags (ITU-T X.690).
INTEGER = 0x02
OCTET_STRING = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
CONSTRUCTED = 0x20
OPENSSH_MAGIC = b"openssh-key-v1\0"
# A DER key is a SEQUENCE that starts with the version or, if encrypted, a SEQUENCE identifying the cipher.
DER_LENGTH = rb"(?:[\x00-\x7f]|\x81.|\x82..)"
DER_PREFIX = re.compile(
    rb"\x30%b(?:\x02\x01[\x00\x01]|\x30%b\x06)" % (DER_LENGTH, DER_LENGTH), re.DOTALL
)
# Valid signature lengths in bytes for each algorithm in RFC 7518 and RFC 8037.
SIGNATURE_BYTES = {
    "HS256": [32],
    "HS384": [48],
    "HS512": [64],
    "ES256K?": [64],
    "ES384": [96],
    "ES512": [132],
    "EdDSA": [64, 114],
    "[RP]S(256|384|512)": range(128, 2049),
}


def is_private_key_prefix(prefix: bytes) -> bool:
    """Return whether ``prefix`` (at least nine bytes) could be the start of a private key."""
    return bool(DER_PREFIX.match(prefix)) or OPENSSH_MAGIC.startswith(
        prefix[: len(OPENSSH_MAGIC)]
    )


def private_key_kind(data: bytes) -> tuple[str, int] | None:
    """Return the kind and byte length of the private key at the start of ``data``, or None if there is none."""
    try:
        return (
            _parse_openssh_key(data)
            if data.startswith(OPENSSH_MAGIC)
            else _parse_der_key(data)
        )
    except (ValueError, IndexError, RecursionError):
        return None


def is_signed_token(header: bytes, signature: bytes) -> bool:
    """Return whether the JSON header names a signing algorithm that matches the signature length (RFC 7515)."""
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else ""
    return any(
        re.fullmatch(regex, algorithm) and len(signature) in sizes
        for regex, sizes in SIGNATURE_BYTES.items()
    )


def _parse_der_key(data: bytes) -> tuple[str, int] | None:
    tag, fields, end = _parse_der_element(memoryview(data), 0)
    if tag != SEQUENCE:
        return None
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    has_version = tags[0] == INTEGER and values[0] in (b"\0", b"\1")
    if has_version and tags[:9] == [INTEGER] * 9:
        return "rsa_private_key", end
    if has_version and tags == [INTEGER] * 6:
        return "dsa_private_key", end
    if has_version and tags[1] == OCTET_STRING and 20 <= len(values[1]) <= 72:
        return "ec_private_key", end
    if (
        has_version
        and tags[1:3] == [SEQUENCE, OCTET_STRING]
        and values[1][0][0] == OBJECT_ID
    ):
        return "pkcs8_private_key", end
    if tags == [SEQUENCE, OCTET_STRING] and [tag for tag, _ in values[0]] == [
        OBJECT_ID,
        SEQUENCE,
    ]:
        return "encrypted_private_key", end
    return None


def _parse_der_element(
    data: memoryview, start: int
) -> tuple[int, memoryview | list, int]:
    """Return the tag, value and end offset of the element at ``start``. Children must fill their parent exactly."""
    tag = data[start]
    length = data[start + 1]
    start = start + 2
    if length > 127:
        length, start = (
            int.from_bytes(data[start : start + length - 128]),
            start + length - 128,
        )
    if start + length > len(data):
        raise ValueError("An element runs past the end of its parent.")
    content = data[start : start + length]
    if not tag & CONSTRUCTED:
        return tag, content, start + length
    children, offset = [], 0
    while offset < length:
        child_tag, child, offset = _parse_der_element(content, offset)
        children.append((child_tag, child))
    return tag, children, start + length


def _parse_openssh_key(data: bytes) -> tuple[str, int] | None:
    """Parse an OpenSSH key: cipher, KDF name, KDF options, key count, public key and private section."""
    (cipher, _, _), offset = _read_ssh_strings(data, len(OPENSSH_MAGIC), 3)
    (public_key, private), end = _read_ssh_strings(data, offset + 4, 2)
    (key_type,), _ = _read_ssh_strings(public_key, 0, 1)
    consistent = (
        cipher != b"none"
        or private[:4] == private[4:8]
        and _read_ssh_strings(private, 8, 1)[0] == [key_type]
    )
    return (
        ("openssh_private_key", end)
        if consistent and private and len(private) % 8 == 0
        else None
    )


def _read_ssh_strings(data: bytes, offset: int, count: int) -> tuple[list[bytes], int]:
    strings = []
    for _ in range(count):
        start = offset + 4
        offset = offset + 4 + int.from_bytes(data[offset : offset + 4])
        if offset > len(data):
            raise ValueError("A string runs past the end of the key.")
        strings.append(data[start:offset])
    return strings, offset
