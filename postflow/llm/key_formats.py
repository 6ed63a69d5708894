"""Structural validation that distinguishes real key material from other high-entropy data."""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from contextlib import suppress

# DER tags.
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20

# DER-encoded OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PASSWORD_CIPHERS = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)

# OIDs of PKCS #7 data and of the plain and encrypted PKCS #12 key bags.
_PKCS7_DATA = bytes.fromhex("2a864886f70d010701")
_KEY_BAGS = (
    bytes.fromhex("2a864886f70d010c0a0101"),
    bytes.fromhex("2a864886f70d010c0a0102"),
)

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP (RFC 9580). Header bytes of a secret-key packet, and the packet types that may follow it:
# signature, secret subkey, trust, user id, public subkey and user attribute.
_PGP_SECRET_KEY = (b"\x94", b"\x95", b"\x96", b"\xc5")
_PGP_KEY_PARTS = (2, 7, 12, 13, 14, 17)

# Public key layout per signing algorithm: counts of curve OIDs, MPIs and raw bytes.
_PGP_PUBLIC_FIELDS = {
    1: (0, 2, 0),  # RSA
    3: (0, 2, 0),  # RSA, for signing only
    17: (0, 4, 0),  # DSA
    19: (1, 1, 0),  # ECDSA
    22: (1, 1, 0),  # EdDSA
    27: (0, 0, 32),  # Ed25519
    28: (0, 0, 57),  # Ed448
}

# Accepted string-to-key (S2K) usage octets; 0 means the secret key is unencrypted.
_PGP_PROTECTIONS = (0, 253, 254, 255)

# Signature lengths in bytes per JSON Web Signature algorithm. RSA lengths depend on the key size.
_SIGNATURE_BYTES = {
    "HS256": {32},
    "HS384": {48},
    "HS512": {64},
    "ES256": {64},
    "ES256K": {64},
    "ES384": {96},
    "ES512": {132},
    "EdDSA": {64, 114},
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 1025)
    ),
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not, ignoring a dangling final character."""
    encoded = re.sub(r"[^A-Za-z0-9+/_-]", "", text)
    usable_length = len(encoded) - (len(encoded) % 4 == 1)
    return base64.urlsafe_b64decode(encoded[:usable_length] + "==")


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and byte length of a complete private key at the start of `data`, or None."""
    try:
        if data.startswith(_PGP_SECRET_KEY):
            return _parse_pgp_key(data)
        return (
            _parse_openssh_key(data)
            if data.startswith(_OPENSSH_MAGIC)
            else _parse_der_key(data)
        )
    except ValueError:
        return None


def is_signed_token(header: str, claims: str, signature: str) -> bool:
    """Check that a JWT's header and claims are JSON objects and its signature length fits `alg`."""
    try:
        header_fields = json.loads(decode_base64(header))
        payload = json.loads(decode_base64(claims))
    except (ValueError, RecursionError):
        return False
    if not isinstance(header_fields, dict) or not isinstance(payload, dict):
        return False
    return len(decode_base64(signature)) in _SIGNATURE_BYTES.get(
        str(header_fields.get("alg")), ()
    )


def _parse_der_element(data: memoryview) -> tuple[int, memoryview, int]:
    """Return the tag, content and total length of the DER element at the start of `data`."""
    if len(data) < 2 or data[1] == 0x80:
        raise ValueError("No definite length")
    start, length = 2, data[1]
    if length > 0x80:
        start += length - 0x80
        length = int.from_bytes(data[2:start])
    if start + length > len(data):
        raise ValueError("An element outgrows its parent")
    return data[0], data[start : start + length], start + length


def _iter_der_children(content: memoryview) -> Iterator[tuple[int, memoryview]]:
    while content:
        tag, child, length = _parse_der_element(content)
        yield tag, child
        content = content[length:]


def _parse_der_key(data: bytes) -> tuple[str, int] | None:
    tag, content, length = _parse_der_element(memoryview(data))
    if tag != _SEQUENCE:
        return None
    stack = [content]
    while stack:
        stack += [
            child
            for tag, child in _iter_der_children(stack.pop())
            if tag & _CONSTRUCTED
        ]
    key_type = _der_key_kind(list(_iter_der_children(content)))
    return (key_type, length) if key_type else None


def _der_key_kind(fields: list[tuple[int, memoryview]]) -> str | None:
    """Infer the private key type from the field layout. Certificates and public keys give None."""
    tags = [tag for tag, _ in fields]
    values = [value for _, value in fields]
    if tags == [_SEQUENCE, _OCTETS]:
        is_encrypted = _algorithm_oid(values[0]).startswith(_PASSWORD_CIPHERS)
        return "encrypted_key" if is_encrypted else None
    if tags[:2] == [_INTEGER, _SEQUENCE] and values[0] == b"\3":
        has_key = any(bag in bytes(values[1]) for bag in _KEY_BAGS)
        return (
            "pkcs12_key"
            if has_key and _algorithm_oid(values[1]) == _PKCS7_DATA
            else None
        )
    if tags[:1] != [_INTEGER] or values[0] not in (b"\0", b"\1"):
        return None
    if tags[:9] == [_INTEGER] * 9:
        return "rsa_key"
    if tags == [_INTEGER] * 6:
        return "dsa_key"
    if tags[1:3] == [_SEQUENCE, _OCTETS] and _algorithm_oid(values[1]):
        return "pkcs8_key"
    if values[0] == b"\1" and tags[1:2] == [_OCTETS] and set(tags[2:]) <= {0xA0, 0xA1}:
        return "ec_key"
    return None


def _algorithm_oid(identifier: memoryview) -> bytes:
    tag, content, _ = _parse_der_element(identifier)
    return bytes(content) if tag == _OBJECT_ID else b""


def _parse_openssh_key(data: bytes) -> tuple[str, int]:
    """Parse an OpenSSH key: cipher, KDF, KDF options, key count, public keys, private section."""

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
            if offset > len(data):
                raise ValueError("A field outgrows the key")
        return offset

    count_offset = skip_strings(len(_OPENSSH_MAGIC), 3)
    num_public_keys = int.from_bytes(data[count_offset : count_offset + 4])
    return "openssh_key", skip_strings(count_offset + 4, num_public_keys + 1)


def _parse_pgp_key(data: bytes) -> tuple[str, int] | None:
    """Validate a secret-key packet and return the key type and length, related packets included."""
    _, start, end = _parse_pgp_packet(data, 0)
    body = data[start:end]
    version = _read_uint(body, 0, 1)
    algorithm = _read_uint(body, 5, 1)
    if version not in (4, 5, 6) or algorithm not in _PGP_PUBLIC_FIELDS:
        return None
    num_curve_oids, num_mpis, num_raw_bytes = _PGP_PUBLIC_FIELDS[algorithm]
    offset = 6 if version == 4 else 10
    if num_curve_oids:
        offset += 1 + _read_uint(body, offset, 1)
    for _ in range(num_mpis):
        offset += 2 + (_read_uint(body, offset, 2) + 7) // 8
    if _read_uint(body, offset + num_raw_bytes, 1) not in _PGP_PROTECTIONS:
        return None
    with suppress(ValueError):
        while (packet := _parse_pgp_packet(data, end))[0] in _PGP_KEY_PARTS:
            end = packet[2]
    return "pgp_key", end


def _parse_pgp_packet(data: bytes, offset: int) -> tuple[int, int, int]:
    """Return the type, body start and body end of the packet at `offset`."""
    header = _read_uint(data, offset, 1)
    length_byte = _read_uint(data, offset + 1, 1)
    if 0x80 <= header < 0xC0 and header & 3 < 3:
        packet_type = header >> 2 & 0x0F
        length_size = 1 << (header & 3)
        length = _read_uint(data, offset + 1, length_size)
    elif header >= 0xC0 and length_byte < 192:
        packet_type = header & 0x3F
        length_size = 1
        length = length_byte
    elif header >= 0xC0 and length_byte < 224:
        packet_type = header & 0x3F
        length_size = 2
        length = _read_uint(data, offset + 1, 2) - (192 << 8) + 192
    elif header >= 0xC0 and length_byte == 255:
        packet_type = header & 0x3F
        length_size = 5
        length = _read_uint(data, offset + 2, 4)
    else:
        raise ValueError("No packet of definite length")
    start = offset + 1 + length_size
    if start + length > len(data):
        raise ValueError("A packet outgrows the key")
    return packet_type, start, start + length


def _read_uint(data: bytes, offset: int, size: int) -> int:
    if offset + size > len(data):
        raise ValueError("A field outgrows the key")
    return int.from_bytes(data[offset : offset + size])
