"""Encode text to token ids from a ``tokenizers`` file, bypassing the full tokenizer pipeline where possible."""

from __future__ import annotations

import string
import struct
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from fleetsnap.llm.by_word import encode_by_word, in_chunks
from fleetsnap.llm.documents import as_bytes, chunks

# Latin, Greek and Cyrillic, in which no letter combines with the next one.
_SIMPLE_SCRIPT_CODE_POINTS = range(0x530)
_PROBE_TEXT = " One  word's,\tthen 12\n\nÉté ΟΔΟΣ " + " ".join(
    f"end{mark} End.{mark}" for mark in string.punctuation
)


def _pack_token_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class TokenEncoder:
    """Produces the ids of ``Tokenizer.encode`` without special tokens, as little-endian unsigned 32-bit integers.

    Normalization and pre-tokenization dominate a tokenizer's run time. If a probe text shows that it splits on
    whitespace and punctuation, each distinct word is encoded only once, and words of plain letters are passed directly
    to the tokenizer's model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self._spelling = dict(self._letter_spellings())
        self._letters = "".join(map(chr, self._spelling))
        self._plain_stem = f"^[{self._letters}]+$" if self._letters else r"[^\s\S]"
        self._folds_case = (
            string.ascii_uppercase.translate(self._spelling) == string.ascii_lowercase
        )
        probe_word_ids = self._word_ids(pa.array(_PROBE_TEXT.encode().split()))
        self.by_word = self._text_ids([_PROBE_TEXT.encode()]) == [
            b"".join(probe_word_ids.to_pylist())
        ]

    def _letter_spellings(self) -> Iterator[tuple[int, str]]:
        """Yield ``(code point, normalized form)`` for each letter that does not split a word.

        Yields nothing if there is no pre-tokenizer or if a plain word could contain an added token.
        """
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        stems = (token.content.rstrip(string.punctuation) for token in added_tokens)
        if pre_tokenizer is None or any(not stem or stem.isalpha() for stem in stems):
            return
        for letter in filter(str.isalpha, map(chr, _SIMPLE_SCRIPT_CODE_POINTS)):
            parts = pre_tokenizer.pre_tokenize_str(
                normalizer.normalize_str(f"a{letter}a") if normalizer else f"a{letter}a"
            )
            if (
                len(parts) == 1
                and parts[0][0].startswith("a")
                and parts[0][0].endswith("a")
            ):
                yield ord(letter), parts[0][0][1:-1]

    def _text_ids(self, texts: Sequence[bytes]) -> list[bytes]:
        decoded_texts = (text.decode(errors="replace") for text in texts)
        return [
            _pack_token_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)
            for text in decoded_texts
        ]

    def _stem_ids(self, stems: Sequence[bytes]) -> list[bytes]:
        tokenize = self._model.tokenize
        translation_table = self._spelling
        return [
            _pack_token_ids(
                [
                    token.id
                    for token in tokenize(stem.decode().translate(translation_table))
                ]
            )
            for stem in stems
        ]

    def _word_ids(self, words: pa.BinaryArray) -> pa.BinaryArray:
        """Split each word into a plain stem and trailing punctuation, and encode each distinct part once.

        Words that do not fit this pattern get an empty stem and go through the full tokenizer.
        """
        words = words.view(pa.string())
        stems = pc.ascii_rtrim(words, string.punctuation)
        is_plain = pc.match_substring_regex(stems, self._plain_stem)
        remainders = pc.replace_with_mask(
            words, is_plain, pc.utf8_ltrim(words.filter(is_plain), self._letters)
        )
        stems = pc.if_else(
            is_plain, pc.ascii_lower(stems) if self._folds_case else stems, ""
        )
        parts = (
            (self._stem_ids, stems.dictionary_encode()),
            (self._text_ids, remainders.dictionary_encode()),
        )
        ids = (
            in_chunks(encode, part.dictionary).take(part.indices)
            for encode, part in parts
        )
        return pc.binary_join_element_wise(*ids, b"")

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
        """Return an iterator over chunks of documents, each paired with the packed token ids of its texts."""
        if self.by_word:
            encoded = encode_by_word(batches, pc.ascii_split_whitespace, self._word_ids)
            return ((chunk, ids.to_pylist()) for chunk, ids in encoded)
        return (
            (chunk, self._text_ids(as_bytes(chunk["text"])))
            for chunk in chunks(batches)
        )
