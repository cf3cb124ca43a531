"""Encode full texts as token ids using a vocabulary file from the `tokenizers` library."""

import codecs
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sheetpanel.llm.texts import each

# Number of texts split into words at a time, to keep intermediate arrays small.
_TEXT_BATCH_SIZE = 128

# Matches a run of Latin or Cyrillic letters that the byte-level pre-tokenizer does not split further.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſА-я]*")

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest to code points starting at U+0100.
_NON_PRINTABLE_BYTES = sorted(
    set(range(256)).difference(map(ord, ByteLevel.alphabet()))
)
_BYTE_TO_UNICODE = "".join(
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    )
    for byte in range(256)
)


def encode(tokenizer: Tokenizer, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the token ids of each UTF-8 text, exactly matching `tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level tokenizers encode words independently. For these, the texts are split into words and
    each distinct word in the batch is encoded only once, which is about five times faster.
    """
    if not _supports_per_word_encoding(tokenizer):
        return (
            np.array(_encode_text(tokenizer, text), np.uint32) for text in each(texts)
        )
    words, word_offsets = _dictionary_encode_words(texts)
    token_ids = pa.array(
        _encode_words(tokenizer, words.dictionary),
        pa.list_(pa.uint32()),
        size=len(words.dictionary),
    )
    return (
        token_ids.take(words.indices[start:end]).flatten().to_numpy()
        for start, end in pairwise(word_offsets)
    )


def _encode_text(tokenizer: Tokenizer, text: bytes) -> list[int]:
    return tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Iterator[list[int]]:
    """Yield token ids per word. Plain words go directly to the tokenizer's model, saving two thirds of the call cost."""
    tokenize = tokenizer.model.tokenize
    for word in words.to_numpy(zero_copy_only=False):
        if _PLAIN_WORD.fullmatch(word.decode(errors="replace")):
            yield [
                token.id
                for token in tokenize(
                    codecs.charmap_decode(word, "strict", _BYTE_TO_UNICODE)[0]
                )
            ]
        else:
            yield _encode_text(tokenizer, word)


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words (with leading whitespace) as a dictionary array, plus each text's offset into that array."""
    word_chunks, word_counts = [], [[0]]
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = texts[start : start + _TEXT_BATCH_SIZE].to_pylist()
        batch_bytes = b"".join(batch)
        text_offsets = np.cumsum([0, *map(len, batch)])
        is_boundary = _word_boundary_mask(np.frombuffer(batch_bytes, np.uint8))
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        word_chunks.append(
            pa.Array.from_buffers(
                pa.binary(),
                len(boundaries) - 1,
                [None, *map(pa.py_buffer, (boundaries, batch_bytes))],
            )
        )
        word_counts.append(np.diff(np.searchsorted(boundaries, text_offsets)))
    encoded_words = (
        pa.chunked_array(word_chunks, pa.binary()).dictionary_encode().combine_chunks()
    )
    return encoded_words, np.concatenate(word_counts).cumsum()


def _word_boundary_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask over byte offsets 0 to `len(text)` inclusive, marking boundaries no byte-level token can span.

    Boundaries fall between a visible character and a space or newline, between a letter and a digit or
    common punctuation mark, and after a single newline. Only Latin-1 letters count as letters here,
    but all two-byte characters from U+00C0 onwards count as visible.
    """
    lead_byte = np.roll(text, 1)[:-1]
    prev_byte = text[:-1]
    next_byte = text[1:]
    is_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    is_letter = _is_ascii_letter(prev_byte) | (lead_byte == 0xC3) & (
        prev_byte | 0x20 != 0xB7
    )
    is_boundary = np.zeros(len(text) + 1, bool)
    is_boundary[1:-1] = is_visible & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    ) | is_letter & (next_byte < ord("A"))
    is_boundary[1:-1] |= (
        (prev_byte == ord("\n")) & is_boundary[:-2] & _is_ascii_letter(next_byte)
    )
    return is_boundary


def _is_ascii_letter(text: np.ndarray) -> np.ndarray:
    return (text | 0x20) - np.uint8(ord("a")) < 26


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    if tokenizer.normalizer is not None or not isinstance(pre_tokenizer, ByteLevel):
        return False
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and all(map(_survives_word_splitting, added_tokens))
    )


def _survives_word_splitting(token: AddedToken) -> bool:
    """Check whether a special token, such as `<|endoftext|>`, is still matched when words are encoded individually."""
    has_boundary = _word_boundary_mask(
        np.frombuffer(token.content.encode(), np.uint8)
    ).any()
    return not (
        has_boundary
        or token.rstrip
        or token.single_word
        or _PLAIN_WORD.fullmatch(token.content)
    )
