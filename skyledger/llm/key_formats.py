"""Detect private keys and signed tokens by structure. Public keys and certificates are not treated as secrets."""

import base64
import binascii
import json
import re
from collections.abc import Mapping

# DER tags (ITU-T X.690).
INTEGER = 0x02
OCTETS = 0x04
OBJECT_ID = 0x06
SEQUENCE = 0x30
# Encoded OID prefixes for password-based encryption (PKCS #5 and #12) and PKCS #7 content types.
PASSWORD_SCHEMES = bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c")
PKCS7_CONTENT = bytes.fromhex("2a864886f70d0107")

OPENSSH_MAGIC = b"openssh-key-v1\0"

# OpenPGP (RFC 9580) packet tags for secret keys, signatures and user ids, and public-key algorithm ids.
SECRET_KEY, SIGNATURE, USER_ID = 5, 2, 13
OPENPGP_ALGORITHMS = (1, 2, 3, 16, 17, 18, 19, 22, 25, 26, 27, 28)

# Valid signature lengths in bytes for each JSON Web Signature algorithm (RFC 7518, RFC 8037).
SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 1025)
    ),
}


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid base64."""
    text = text.rstrip("=")
    try:
        return base64.b64decode(
            text + "=" * (-len(text) % 4), altchars=b"-_", validate=True
        )
    except binascii.Error:
        return b""


def detect_private_key_kind(data: bytes) -> str | None:
    """Return the key type if all of ``data`` parses as a private key, otherwise ``None``."""
    if data.startswith(OPENSSH_MAGIC):
        return "openssh_key" if _is_openssh_key(data) else None
    if _is_openpgp_key(data):
        return "openpgp_key"
    outer_fields = _parse_der_fields(data) if data.startswith(bytes([SEQUENCE])) else []
    if len(outer_fields) != 1 or not (fields := _parse_der_fields(outer_fields[0][1])):
        return None
    tags, values = zip(*fields, strict=True)
    version = int.from_bytes(values[0]) if tags[0] == INTEGER else None

    if version == 0 and tags == (INTEGER,) * 9:
        modulus, p, q = (int.from_bytes(values[i]) for i in (1, 4, 5))
        return "rsa_key" if modulus == p * q > 0 else None
    if version == 0 and tags == (INTEGER,) * 6 and len(values[1]) >= 64:
        return "dsa_key"
    if (
        version == 1
        and tags[1:2] == (OCTETS,)
        and len(values[1]) >= 20
        and set(tags[2:]) <= {0xA0, 0xA1}
    ):
        return "ec_key"
    if (
        version in (0, 1)
        and tags[1:3] == (SEQUENCE, OCTETS)
        and _parse_algorithm_oid(values[1])
        and _parse_der_fields(values[2])
    ):
        return "pkcs8_key"
    if tags == (SEQUENCE, OCTETS) and _parse_algorithm_oid(values[0]).startswith(
        PASSWORD_SCHEMES
    ):
        return "encrypted_key"
    if (
        version == 3
        and tags[1:2] == (SEQUENCE,)
        and _parse_algorithm_oid(values[1]).startswith(PKCS7_CONTENT)
    ):
        return "pkcs12_store"
    return None


def is_encrypted_pem(headers: Mapping[str, str], body: bytes) -> bool:
    """Return whether the PEM headers (RFC 1421) specify a block cipher and IV, and the body is block-aligned."""
    dek_match = re.fullmatch(
        r"[\w-]+,((?:[0-9A-Fa-f]{16}){1,2})", headers.get("DEK-Info", "")
    )
    if headers.get("Proc-Type") != "4,ENCRYPTED" or not dek_match:
        return False
    return len(body) >= 32 and len(body) % (len(dek_match[1]) // 2) == 0


def is_signed_token(token: str) -> bool:
    """Return whether a three-part JWS has a JSON header, a payload, and a valid signature length for its ``alg``."""
    header, payload, signature = map(from_base64, token.split("."))
    try:
        fields = json.loads(header)
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return (
        bool(payload)
        and isinstance(algorithm, str)
        and len(signature) in SIGNATURE_BYTES.get(algorithm, ())
    )


def _parse_der_fields(data: bytes) -> list[tuple[int, bytes]]:
    """Parse DER fields into (tag, value) pairs. Return an empty list unless they span ``data`` exactly."""
    fields, offset = [], 0
    while offset + 2 <= len(data):
        tag, length = data[offset], data[offset + 1]
        offset += 2
        if length >= 0x80:
            num_length_bytes = length - 0x80
            length = int.from_bytes(data[offset : offset + num_length_bytes])
            offset += num_length_bytes
        fields.append((tag, data[offset : offset + length]))
        offset += length
    return fields if offset == len(data) else []


def _parse_algorithm_oid(data: bytes) -> bytes:
    """Return the leading OID from the contents of a DER sequence, or empty bytes if there is none."""
    fields = _parse_der_fields(data)
    return fields[0][1] if fields and fields[0][0] == OBJECT_ID else b""


def _is_openssh_key(data: bytes) -> bool:
    """Return whether the bytes after the magic prefix follow the OpenSSH private key layout.

    Expects a cipher name, KDF name, KDF options, a key count of 1, the public and private sections, and an
    optional authentication tag.
    """

    def skip_strings(offset: int, count: int) -> int:
        for _ in range(count):
            offset += 4 + int.from_bytes(data[offset : offset + 4])
        return offset

    offset = skip_strings(len(OPENSSH_MAGIC), 3)
    return data[offset : offset + 4] == b"\0\0\0\1" and len(data) - skip_strings(
        offset + 4, 2
    ) in (0, 16)


def _is_openpgp_key(data: bytes) -> bool:
    """Return whether ``data`` is a v4-v6 secret key with a known algorithm, followed by a user id or signature."""
    packets = _parse_openpgp_packets(data)
    if not packets or packets[0][0] != SECRET_KEY or len(key := packets[0][1]) < 32:
        return False
    return (
        key[0] in (4, 5, 6)
        and key[5] in OPENPGP_ALGORITHMS
        and bool({USER_ID, SIGNATURE} & dict(packets).keys())
    )


def _parse_openpgp_packets(data: bytes) -> list[tuple[int, bytes]]:
    """Parse OpenPGP packets in the legacy or current format into (tag, body) pairs.

    Returns an empty list unless the packets span ``data`` exactly.
    """
    packets, offset = [], 0
    while offset + 3 <= len(data) and data[offset] & 0x80:
        tag = data[offset] & 0x3F
        length_byte = data[offset + 1]
        if not data[offset] & 0x40:
            tag, header_size = tag >> 2, 1 + (1 << (tag & 3))
            length = int.from_bytes(data[offset + 1 : offset + header_size])
        elif length_byte < 192:
            header_size, length = 2, length_byte
        elif length_byte < 255:
            header_size = 3
            length = (length_byte - 192 << 8) + data[offset + 2] + 192
        else:
            header_size = 6
            length = int.from_bytes(data[offset + 2 : offset + 6])
        packets.append(
            (tag, data[offset + header_size : offset + header_size + length])
        )
        offset += header_size + length
    return packets if offset == len(data) else []
