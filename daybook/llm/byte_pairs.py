"""Byte-pair encoding (BPE) from a tiktoken rank file, supporting words of any length.

tiktoken can take quadratic time in the length of a word, and a long enough run of whitespace
overflows its pre-tokenizer. Splitting such a run would change the token IDs, so this module applies
the BPE merges for long words itself.
"""

from __future__ import annotations

import base64
import heapq

import regex
import tiktoken

from daybook.tasks import register_module_by_value

register_module_by_value(__name__)

# Pre-tokenization pattern that byte-level BPE uses to split text before merging.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairEncoder:
    """A BPE encoder backed by tiktoken, with a heap-based fallback for long words.

    ``long_word`` is the length threshold for the fallback. It never affects the token IDs.
    """

    def __init__(self, rank_file: bytes, long_word: int = 10_000):
        entries = (line.rpartition(b" ") for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, _, rank in entries}
        self._library = tiktoken.Encoding(
            "ranks",
            pat_str=PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )
        self._long_word = long_word
        self._long_run = regex.compile(
            rf"(?<!\s)\s{{{long_word}}}|(?<!\S)\S{{{long_word}}}"
        )

    def encode(self, text: str) -> list[int]:
        if len(text) < self._long_word or not self._long_run.search(text):
            return self._library.encode_ordinary(text)
        ids = []
        for word in regex.findall(PRETOKENIZE_PATTERN, text):
            is_long = len(word) >= self._long_word
            ids += (
                self._merged(word.encode())
                if is_long
                else self._library.encode_ordinary(word)
            )
        return ids

    def _merged(self, word: bytes) -> list[int]:
        """Encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
        if word in self.ranks:
            return [self.ranks[word]]
        size, heap = len(word), []
        # Indexed by token start offset: its end offset (0 once merged away) and the previous start.
        ends = [*range(1, size + 1), 0]
        prev_starts = list(range(-1, size))

        def push_candidate(start: int) -> None:
            end = ends[ends[start]]
            if end and (rank := self.ranks.get(word[start:end])) is not None:
                heapq.heappush(heap, (rank, start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            middle = ends[start]
            if middle and ends[middle] == end:
                ends[start], ends[middle], prev_starts[end] = end, 0, start
                push_candidate(start)
                if start:
                    push_candidate(prev_starts[start])
        return [self.ranks[word[start:end]] for start, end in enumerate(ends) if end]
