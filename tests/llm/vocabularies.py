"""Reference tokenizers that encode full texts directly with the upstream libraries."""

import os
from functools import cache

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from daybook.llm.queries import BYTE_VOCABULARY, PIECE_VOCABULARY

# Synthetic texts with whitespace, punctuation, markers and scripts that tokenizers treat specially.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "a ",
    "  two  spaces   and more  ",
    "it's 'll . ,, ?! 12.5,7\n\n\n x\r\n\ty \xa0 z　   .",
    "a<|endoftext|> <|endoftext|>  <s> </s> <unk> <0x41>",
    "▁ marked ▁▁ words",
    "שלום 世界，你好 😀😀 é à \x00\x1f end.",
    "x" * 3000,
]


@cache
def byte_level(specials_as_text: bool) -> Tokenizer:
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)
    )
    tokenizer.encode_special_tokens = specials_as_text
    return tokenizer


@cache
def piecewise() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], PIECE_VOCABULARY)
    )
