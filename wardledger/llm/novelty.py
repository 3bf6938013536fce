"""Distinguish secrets from identifiers by how many bytes they add to compressed text.

An identifier made of known words compresses well given the surrounding code and a dictionary of identifiers. A random
key offers no back-references, so each character costs nearly a byte.
"""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import zstandard

# Secret kinds, in tie-break order for findings with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "novel")

# Patterns reported regardless of novelty: password or key assignments, access key ids and long hex strings.
# Each is paired with the minimum length of its capture group.
_KNOWN_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
        ),
        6,
    ),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]{24,})"), 24),
}

# Keywords and URL usernames that may precede a secret.
_SENSITIVE_KEYWORD_PATTERN = (
    r"passw|passphrase|pwd|secret|token|key\b|key_|credential|\bauth\b|auth_|authorization|bearer|signature"
    r"|://[\w.%+-]+:"
)
_SENSITIVE_CONTEXT_RE = re.compile(_SENSITIVE_KEYWORD_PATTERN, re.ASCII | re.IGNORECASE)
_SENSITIVE_CONTEXT_CHARS = 48
_CANDIDATE_RE = re.compile(
    r"(?<![A-Za-z0-9+/_~-])[A-Za-z0-9+_~-][A-Za-z0-9+/_~.-]{10,}[A-Za-z0-9+/_~-]={0,2}"
)
_PLAIN_WORDS_RE = re.compile(r"[A-Z]?[a-z]+(?:[./_-][A-Z]?[a-z]+)*+|[A-Z_]+")

# High compression levels also use back-references as short as three bytes.
_COMPRESSION_LEVEL = 19

# Every text containing a secret matches this pattern, so other texts can skip the full scan.
PREFILTER_PATTERN = rf"(?i:{_SENSITIVE_KEYWORD_PATTERN})|AKIA|[0-9a-f]{{24}}"

# Common words in identifiers and placeholders in code and configuration.
CODE_WORDS = (
    "access account admin api application auth authentication authorization bearer bucket builder cache callback "
    "certificate change client cloud config configuration connection context cookie create credentials current "
    "database default description development directory encoded encryption endpoint environment example expired "
    "factory field file from generate get handler header here identifier identity index insert internal key length "
    "load local manager message name object options parameter password path placeholder prefix primary private "
    "production project property provider public read refresh region replace repository request resource response "
    "sample secret server service session settings signature signing storage store string system temporary test "
    "timeout token type update user username validate value variable vault version with your"
).split()


class Finding(NamedTuple):
    """A secret at code-point offsets ``[start, end)``. ``novelty`` is its compressed bytes per character."""

    kind: str
    start: int
    end: int
    novelty: float


class SecretScanner:
    """Detects known secret patterns and incompressible strings near sensitive keywords."""

    def __init__(
        self, identifiers: Sequence[str], min_novelty: float, context_chars: int
    ):
        case_variants = (
            f"{word.title()} _{word}_ _{word.upper()}_" for word in CODE_WORDS
        )
        content = " ".join([*identifiers, *case_variants]).encode()
        dictionary = zstandard.ZstdCompressionDict(
            content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL, source_size=4 * context_chars, dict_size=len(content)
        )
        dictionary.precompute_compress(compression_params=params)
        self._compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        self._min_novelty = min_novelty
        self._context_chars = context_chars

    def scan(self, text: str) -> list[Finding]:
        """Return all findings sorted by start and kind, skipping novel strings contained in a known-pattern match."""
        spans = sorted(
            (*match.span(), kind)
            for kind, (pattern, min_length) in _KNOWN_SECRET_PATTERNS.items()
            for match in pattern.finditer(text)
            if len(match[1]) >= min_length
        )
        findings = [
            Finding(kind, start, end, self.novelty(text, start, end))
            for start, end, kind in spans
        ]
        starts = [start for start, _, _ in spans]
        max_ends = [0, *accumulate((end for _, end, _ in spans), max)]
        for start, end in _find_sensitive_strings(text):
            is_known = max_ends[bisect_left(starts, start + 1)] >= end
            if (
                not is_known
                and (novelty := self.novelty(text, start, end)) >= self._min_novelty
            ):
                findings.append(Finding("novel", start, end, novelty))
        return sorted(
            findings,
            key=lambda finding: (finding.start, SECRET_KINDS.index(finding.kind)),
        )

    def novelty(self, text: str, start: int, end: int) -> float:
        """Return the bytes per character that the span adds to its compressed context.

        Other occurrences of the span are removed from the context, or a repeated secret would compress and be missed.
        """
        candidate = text[start:end]
        raw_context = f"{text[end : end + self._context_chars]}\n{text[max(0, start - self._context_chars) : start]}"
        context = raw_context.replace(candidate, "").encode()
        added_bytes = len(
            self._compressor.compress(context + candidate.encode())
        ) - len(self._compressor.compress(context))
        return added_bytes / len(candidate)


def _find_sensitive_strings(text: str) -> Iterator[tuple[int, int]]:
    """Yield the spans of key-like strings that start shortly after a sensitive keyword."""
    keyword_ends = [keyword.end() for keyword in _SENSITIVE_CONTEXT_RE.finditer(text)]
    for match in _CANDIDATE_RE.finditer(text, keyword_ends[0]) if keyword_ends else ():
        keyword_end = keyword_ends[bisect_left(keyword_ends, match.start() + 1) - 1]
        if (
            match.start() - keyword_end <= _SENSITIVE_CONTEXT_CHARS
            and not _PLAIN_WORDS_RE.fullmatch(match[0])
        ):
            yield match.span()
