"""A common interface to Hugging Face and SentencePiece tokenizers that also exposes each token's bytes."""

import json
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from doublebill.llm.tokens import (
    BYTE_SPELLINGS,
    WORD_ENDS,
    Spellings,
    can_split_at_word_boundaries,
)

# SentencePiece represents a space with this character.
_PIECE_SPACE = "▁"
# Matches pieces that could span a word boundary at which texts are split.
_ACROSS_WORDS = re.compile(
    rb"[^ ] |[A-Za-z][%s]|.\n|\n." % re.escape(WORD_ENDS), re.DOTALL
)


class Vocabulary(NamedTuple):
    """Token bytes indexed by token id, and an ``open`` factory that creates the tokenizer inside a task.

    The tokenizer expects texts with a leading space, matching the dummy prefix that SentencePiece would add.
    """

    token_bytes: pa.Array
    open: Callable[[], Spellings]


def load_vocabulary(path: str) -> Vocabulary:
    """Load a byte-level ``tokenizers`` JSON file, or a SentencePiece model for any other extension.

    The file is read on the driver and serialized with the job. Special token strings are treated as plain text.
    """
    file = Path(path)
    return (
        _build_byte_level_vocabulary(file.read_text(encoding="utf-8"))
        if file.suffix == ".json"
        else _pieces(file.read_bytes())
    )


def _build_byte_level_vocabulary(tokenizer_json: str) -> Vocabulary:
    split_by_word = can_split_at_word_boundaries(json.loads(tokenizer_json))
    char_to_byte = {char: byte for byte, char in enumerate(BYTE_SPELLINGS)}
    id_to_token = {
        token_id: token
        for token, token_id in Tokenizer.from_str(tokenizer_json).get_vocab().items()
    }

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    def open_tokenizer() -> Spellings:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        return Spellings.of_tokenizer(tokenizer, split_by_word)

    token_bytes = [
        token_to_bytes(id_to_token.get(token_id, ""))
        for token_id in range(max(id_to_token) + 1)
    ]
    return Vocabulary(pa.array(token_bytes, pa.large_binary()), open_tokenizer)


def _pieces(model: bytes) -> Vocabulary:
    processor = SentencePieceProcessor(model_proto=model)

    def id_to_bytes(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:-1])
            if processor.is_byte(token_id)
            else piece.replace(_PIECE_SPACE, " ").encode()
        )

    token_bytes = list(map(id_to_bytes, range(processor.get_piece_size())))
    preserves_whitespace = (
        b"".join(token_bytes[token_id] for token_id in processor.encode("\n  a "))
        == b" \n  a "
    )
    split_by_word = preserves_whitespace and not any(
        map(_ACROSS_WORDS.search, token_bytes)
    )

    def open_tokenizer() -> Spellings:
        encode = SentencePieceProcessor(model_proto=model).encode
        # A newline never merges into another piece, so prepending one encodes the word without the dummy prefix space.
        n_prefix_tokens = len(encode("\n"))
        return Spellings(
            lambda word: (
                encode(f"\n{word}")[n_prefix_tokens:]
                if split_by_word
                else encode(word[1:])
            ),
            split_by_word,
        )

    return Vocabulary(pa.array(token_bytes, pa.large_binary()), open_tokenizer)
