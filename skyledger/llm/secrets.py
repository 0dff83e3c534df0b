"""Detect and mask credentials.

Plain regex rules detect assignments (``assign``), cloud access keys (``access``) and long hexadecimal strings
(``hex``). Any other string that looks encoded is a candidate: it is decoded and parsed, and reported only if it
is a private key, a signed token, or text containing a secret (``encoded``). This avoids false positives on
base64-encoded images, hashes and certificates.
"""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column

from skyledger.llm.key_formats import (
    from_base64,
    is_encrypted_pem,
    is_signed_token,
    detect_private_key_kind,
)
from skyledger.llm.texts import Texts, map_text_blocks

PLAIN_KINDS = ("assign", "access", "hex")

ARMOURED_BLOCK_PATTERN = (
    r"-----BEGIN ([A-Z0-9 ]+)-----((?:[^-]++|-(?!----))++)-----END \1-----"
)
# Long base64 lines, optionally followed by a shorter final chunk on its own line.
WRAPPED_BASE64_PATTERN = r"(?<![\w+/])[\w+/]{60,}+(?:\r?\n *+[\w+/]{60,}+)*+(?:\r?\n *+[\w+/]++(?![^=\r\n]))?={0,2}"

Span = tuple[str, int, int]


@dataclass(frozen=True)
class Rule:
    """A detection rule. ``confirm`` returns the secret kind for a match of ``pattern``, or None to reject it.

    ``pattern`` only runs on texts that pass the ``screen`` prefilter, which Arrow evaluates over a whole block in
    linear time.
    """

    screen: str
    pattern: str
    confirm: Callable[[re.Match], str | None]


def _classify_decoded_data(data: bytes) -> str | None:
    """Return the kind of secret in ``data``, if any. Recursion terminates because decoding shrinks the input."""
    if kind := detect_private_key_kind(data):
        return kind
    contains_secret = data.isascii() and any(
        kind != "hex" for kind, _, _ in _scan(data.decode(), RULES)
    )
    return "encoded" if contains_secret else None


def _classify_base64_block(match: re.Match) -> str | None:
    """Classify multiline base64, bare or ASCII-armoured. Armoured blocks may have escaped newlines, as in JSON."""
    label, content = match.groups()
    if not label:
        return (
            _classify_decoded_data(from_base64("".join(match[0].split())))
            if "\n" in match[0]
            else None
        )
    lines = [
        line.strip() for line in re.split(r"\\[rn]|\n", re.sub(r"\\+", r"\\", content))
    ]
    headers = dict(line.split(": ", 1) for line in lines if ": " in line)
    # Skip the OpenPGP checksum line ("=" followed by four characters).
    encoded = "".join(
        line
        for line in lines
        if ": " not in line and not re.fullmatch(r"=[^=]{4}", line)
    )
    body = from_base64(re.sub(r"[\\\s]", "", encoded))
    if label.endswith("PRIVATE KEY") and is_encrypted_pem(headers, body):
        return "encrypted_key"
    return detect_private_key_kind(body)


RULES = (
    Rule(
        r"(?i)passw|secret|token|api_?key",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda match: "assign" if len(match[2]) >= 6 else None,
    ),
    Rule(r"AKIA", r"AKIA[A-Z0-9]{16,}", lambda match: "access"),
    Rule(r"[0-9a-f]{24}", r"[0-9a-f]{24,}", lambda match: "hex"),
    Rule(
        r"-----BEGIN |[\w+/]{60}\r?\n",
        f"{ARMOURED_BLOCK_PATTERN}|{WRAPPED_BASE64_PATTERN}",
        _classify_base64_block,
    ),
    Rule(
        r"[\w-]\.[\w-]{40}",
        r"(?<![\w-])e[wy][\w-]{14,}+\.[\w-]++\.[\w-]{40,}",
        lambda match: "signed_token" if is_signed_token(match[0]) else None,
    ),
    # The shortest secret ("token=" plus six characters) is 12 bytes: 24 hex digits or 16 base64 characters.
    Rule(
        r"[0-9A-Fa-f]{24}",
        r"(?:[0-9A-Fa-f]{2}){12,}+",
        lambda match: _classify_decoded_data(bytes.fromhex(match[0])),
    ),
    Rule(
        r"[\w+/-]{16}",
        r"[\w+/-]{16,}={0,2}",
        lambda match: _classify_decoded_data(from_base64(match[0])),
    ),
)


def find_secrets(text: Column | str) -> Column:
    """Return all secrets in the full text as an array of ``kind``, ``start`` and exclusive ``end``.

    Offsets are in code points. Spans are sorted by start, then by ``RULES`` order. Spans from the same rule never
    overlap, but spans from different rules may. Null or empty text yields an empty array.
    """
    schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return map_text_blocks(text, lambda texts: {"secrets": _scan_block(texts)}, schema)[
        "secrets"
    ]


def mask_secrets(text: Column | str, mask: str = "[secret]") -> Column:
    """Replace secrets with ``mask``, merging overlapping or adjacent spans. Null text becomes an empty string."""

    def mask_spans(string: str, spans: list[Span]) -> str:
        parts, cursor = [], 0
        for _, start, end in spans:
            if start > cursor or not parts:
                parts += [string[cursor:start], mask]
            cursor = max(cursor, end)
        return "".join(parts) + string[cursor:]

    def mask_block(texts: Texts) -> dict:
        return {"text": list(map(mask_spans, texts.strings(), _scan_block(texts)))}

    return map_text_blocks(text, mask_block, "text string")["text"]


def _scan_block(texts: Texts) -> list[list[Span]]:
    values = texts.to_arrow()
    spans_by_row = [[] for _ in range(len(texts))]
    prefilter_hits = np.array(
        [pc.match_substring_regex(values, rule.screen) for rule in RULES]
    ).T
    candidate_rows = np.flatnonzero(prefilter_hits.any(axis=1))
    for row, string in zip(
        candidate_rows, texts.take(candidate_rows).strings(), strict=True
    ):
        spans_by_row[row] = _scan(
            string, (RULES[index] for index in np.flatnonzero(prefilter_hits[row]))
        )
    return spans_by_row


def _scan(string: str, rules: Iterable[Rule]) -> list[Span]:
    matches = (
        (rule, match)
        for rule in rules
        for match in re.finditer(rule.pattern, string, re.ASCII)
    )
    spans = [
        (kind, *match.span())
        for rule, match in matches
        if (kind := rule.confirm(match))
    ]
    return sorted(spans, key=lambda span: span[1])
