"""Detect credentials in text using known patterns and sliding-window entropy."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length

from daybook.llm.texts import map_texts
from daybook.tasks import register_module_by_value

register_module_by_value(__name__)

ENTROPY = "entropy"
_KEYWORDS = "(?i:password|passwd|secret|token|api_?key)"

# Secret type -> (regex whose first group captures the secret, minimum secret length).
KNOWN_SECRET_PATTERNS = {
    "assign": (_KEYWORDS + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
_SECRET_TYPES = [*KNOWN_SECRET_PATTERNS, ENTROPY]
_CANDIDATE_CHARACTERS = "A-Za-z0-9+/_-"
_CONTEXT_CHARS = 32


class Alphabet(NamedTuple):
    """A character class and the thresholds for flagging a window of it as high-entropy.

    ``bits`` is the minimum Shannon entropy per character. ``switches`` is the minimum number of
    transitions between digits, uppercase and lowercase, which filters out long words and names.
    """

    characters: str
    window: int
    bits: float
    switches: int


class Span(NamedTuple):
    """A secret's location, as zero-based code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """A secret scanner with configurable entropy alphabets (hex, base32, base64) and allowlists.

    A candidate string is skipped if ``allowed`` matches anywhere in it, or ``allowed_after``
    matches the end of the preceding text. The allowlists never suppress a known-pattern match.

    An assignment's span covers only its value or, with ``whole_matches``, starts at its keyword.
    """

    alphabets: tuple[Alphabet, ...] = (
        Alphabet("0-9A-Fa-f", window=24, bits=3.0, switches=5),
        Alphabet("A-Z2-7", window=20, bits=3.6, switches=3),
        Alphabet(_CANDIDATE_CHARACTERS, window=20, bits=3.8, switches=9),
    )
    # UUIDs, documentation placeholders, and sequential letters or digits.
    allowed: tuple[str, ...] = (
        r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
        r"(?i)example|placeholder|changeme|xxxxxxxx",
        r"(?i)abcdefghij|0123456789",
    )
    # Published checksums, commit ids and embedded media.
    allowed_after: tuple[str, ...] = (
        r"(?i)\b(sha-?\d+|md5|checksum|commit)[ :=]+",
        r"integrity=[\"']",
        r";base64,",
    )
    whole_matches: bool = False

    def spans(self, text: Column | str) -> Column:
        """Return an array of (kind, start, end) structs, sorted by start and then kind.

        Null and empty texts give an empty array. Each kind is detected independently, so spans
        may overlap.
        """
        return map_texts(
            text, self._scan_texts, "array<struct<kind string, start int, end int>>"
        )

    def redact(self, docs: DataFrame, replacement: str = "[REDACTED]") -> DataFrame:
        """Replace each contiguous range of secrets in ``text`` with ``replacement``.

        ``n_chars``, if present, is updated for redacted rows. Null texts and all other columns
        are unchanged. Duplicate rows are preserved, and empty input returns no rows.
        """

        def redact_texts(texts: pa.Array) -> list[str | None]:
            return [
                _redact_spans(texts[row].as_py(), spans, replacement) if spans else None
                for row, spans in enumerate(self._scan_texts(texts))
            ]

        redacted = map_texts("text", redact_texts, "string")
        updates = {"text": coalesce(redacted, "text")}
        if "n_chars" in docs.columns:
            updates["n_chars"] = coalesce(length(redacted), "n_chars")
        return docs.withColumns(updates)

    def scan(self, text: str) -> list[Span]:
        """Return the secret spans in a single text."""
        spans = [
            Span(kind, *match.span(0 if self.whole_matches else 1))
            for kind, (pattern, min_length) in KNOWN_SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        spans += [
            Span(ENTROPY, *interval)
            for interval in _merged(sorted(self._random_parts(text)))
        ]
        return sorted(
            spans, key=lambda span: (span.start, _SECRET_TYPES.index(span.kind))
        )

    @property
    def _candidate(self) -> str:
        char_classes = "".join(
            f"[{alphabet.characters}]|" for alphabet in self.alphabets
        )
        min_window = min([alphabet.window for alphabet in self.alphabets], default=20)
        return f"(?:{char_classes}[{_CANDIDATE_CHARACTERS}]){{{min(min_window, 20)},}}"

    def _scan_texts(self, texts: pa.Array) -> list[list[Span]]:
        """Scan a batch of texts, prefiltering with Arrow's much faster regex matching.

        The prefilter misses nothing: every secret has a keyword or is inside a candidate string.
        """
        results = [[] for _ in range(len(texts))]
        needs_scan = pc.match_substring_regex(texts, f"{_KEYWORDS}|{self._candidate}")
        for row in np.flatnonzero(needs_scan.to_numpy(zero_copy_only=False)):
            results[row] = self.scan(texts[row].as_py())
        return results

    def _random_parts(self, text: str) -> Iterator[tuple[int, int]]:
        for candidate in re.finditer(self._candidate, text):
            prefix = text[
                max(candidate.start() - _CONTEXT_CHARS, 0) : candidate.start()
            ]
            if any(re.search(pattern, candidate[0]) for pattern in self.allowed):
                continue
            if any(
                re.search(pattern + r"\Z", prefix) for pattern in self.allowed_after
            ):
                continue
            for alphabet in self.alphabets:
                run_pattern = re.compile(
                    f"[{alphabet.characters}]{{{alphabet.window},}}"
                )
                for run in run_pattern.finditer(text, *candidate.span()):
                    for start, end in _expand_to_token_boundaries(
                        run[0], find_high_entropy_windows(run[0], alphabet)
                    ):
                        yield run.start() + start, run.start() + end


def find_high_entropy_windows(
    run: str, alphabet: Alphabet
) -> Iterator[tuple[int, int]]:
    """Yield the windows of ``run`` that meet the alphabet's thresholds, in O(1) per character.

    Entropy is ``log2(n) - sum(c * log2(c)) / n`` over the counts ``c``. Each step changes two
    counts, and the sum is kept in fixed point so that it does not drift along a long run.
    """
    size, scale = alphabet.window, 1 << 32
    terms = [0] + [
        round(count * math.log2(count) * scale) for count in range(1, size + 1)
    ]
    max_total = (math.log2(size) - alphabet.bits) * size * scale
    counts, total, transitions = Counter(), 0, 0
    for i, incoming in enumerate(run):
        if i >= size:
            outgoing = run[i - size]
            counts[outgoing] -= 1
            total += terms[counts[outgoing]] - terms[counts[outgoing] + 1]
            transitions -= _is_char_class_transition(outgoing, run[i - size + 1])
        counts[incoming] += 1
        total += terms[counts[incoming]] - terms[counts[incoming] - 1]
        transitions += i > 0 and _is_char_class_transition(run[i - 1], incoming)
        if i + 1 >= size and total <= max_total and transitions >= alphabet.switches:
            yield i + 1 - size, i + 1


def _is_char_class_transition(a: str, b: str) -> bool:
    return (a + b).isalnum() and (a.isdigit(), a.isupper()) != (
        b.isdigit(),
        b.isupper(),
    )


def _expand_to_token_boundaries(
    run: str, windows: Iterable[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Expand windows over adjacent alphanumeric characters so that the whole key is covered."""
    prev_end = 0
    for start, end in _merged(windows):
        if end > prev_end:
            while start > prev_end and run[start - 1].isalnum():
                start -= 1
            while end < len(run) and run[end].isalnum():
                end += 1
            prev_end = end
            yield start, end


def _merged(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent intervals. The input must be sorted by start."""
    merged = []
    for start, end in intervals:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _redact_spans(text: str, spans: list[Span], replacement: str) -> str:
    bounds = [
        0,
        *(
            bound
            for interval in _merged(span[1:] for span in spans)
            for bound in interval
        ),
        len(text),
    ]
    return replacement.join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
