"""Encode texts as token ids with the ``tokenizers`` library."""

import json
import re
import string
from array import array
from itertools import batched, filterfalse, pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pricegap.llm.arrays import (
    TextBuffer,
    to_bytes_list,
    to_text_buffer,
    lengths_to_offsets,
    byte_isin,
    concat_ranges,
    split_words,
)

_CACHE_ENTRY_BYTES = 110
_WORDS_PER_CALL = 512

# After a letter, these characters start a new word, so word-punctuation pairs do not inflate the vocabulary.
_TRAILING_PUNCTUATION = b".,;:!?#$%&*"
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x180))))

# Tokenizer pipeline steps that never cross a word boundary. Each word pre-tokenizer drops whitespace, keeps runs of
# letters intact, and ends them at any punctuation.
_WORD_LEVEL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_LEVEL_PRE_TOKENIZER = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": False,
}


class Encoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    If the tokenizer's definition shows that a word's tokens do not depend on context, each distinct word is encoded
    once and kept in a cache of about ``memo_bytes``, which is several times faster. Otherwise texts are encoded whole.
    """

    def __init__(self, definition: str, memo_bytes: int = 72 << 20):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo, self._room = {}, memo_bytes
        self._letters = _build_translation_table(self._tokenizer)
        self._is_plain = re.compile(f"[{''.join(map(chr, self._letters))}]+").fullmatch
        self.by_word = _can_encode_by_word(self._tokenizer)

    @property
    def highest_id(self) -> int:
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets that delimit each text."""
        return self._encode_words(texts) if self.by_word else self._encode_texts(texts)

    def _encode_texts(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        decoded = (
            texts.data[start:stop].decode(errors="replace")
            for start, stop in pairwise(texts.bounds)
        )
        ids = [
            np.array(
                self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
            )
            for text in decoded
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _encode_words(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        split_mask = (
            byte_isin(texts.data, _TRAILING_PUNCTUATION)[1:]
            & byte_isin(texts.data, string.ascii_letters.encode())[:-1]
        )
        words = split_words(texts, cuts=np.flatnonzero(split_mask) + 1)
        unique_words = to_bytes_list(words.vocabulary)
        # Common words tend to be cached early, so evict the newest entries first.
        while self._room < 0:
            self._room += _CACHE_ENTRY_BYTES + 3 * len(self._memo.popitem()[0])
        self._remember(list(filterfalse(self._memo.__contains__, unique_words)))
        encoded = to_text_buffer(
            pa.array(list(map(self._memo.get, unique_words)), pa.large_binary())
        )
        ids = np.frombuffer(encoded.data, np.uint32)
        offsets = encoded.bounds // 4
        lengths = np.diff(offsets)[words.ids]
        return (
            ids[concat_ranges(offsets[words.ids], lengths)],
            lengths_to_offsets(lengths)[words.bounds],
        )

    def _remember(self, words: list[bytes]) -> None:
        self._room -= _CACHE_ENTRY_BYTES * len(words) + 3 * sum(map(len, words))
        tokenize = self._tokenizer.model.tokenize
        fallback_words = {}
        for word in words:
            if self._is_plain(text := word.decode(errors="replace")):
                tokens = tokenize(text.translate(self._letters))
                self._memo[word] = array("I", [token.id for token in tokens]).tobytes()
            else:
                fallback_words[word] = text
        for batch in batched(fallback_words, _WORDS_PER_CALL):
            encoded = self._tokenizer.encode(
                [*map(fallback_words.get, batch)],
                is_pretokenized=True,
                add_special_tokens=False,
            )
            ids, offsets = array("I", encoded.ids), np.searchsorted(
                encoded.word_ids, np.arange(len(batch) + 1)
            )
            self._memo.update(
                zip(
                    batch,
                    (
                        ids[start:stop].tobytes()
                        for start, stop in pairwise(offsets.tolist())
                    ),
                )
            )


def _can_encode_by_word(tokenizer: Tokenizer) -> bool:
    """Check that all steps are known to be word-level and no added token can span words or match in a letter run."""

    def get_steps(component: object, sequence_key: str) -> list[dict]:
        definition = (
            {sequence_key: []}
            if component is None
            else json.loads(component.__getstate__())
        )
        return definition.get(sequence_key, [definition])

    first_step, *remaining_steps = get_steps(
        tokenizer.pre_tokenizer, "pretokenizers"
    ) or [None]
    is_unsafe_token = re.compile(
        rf"\s|[^\W\d_][{re.escape(_TRAILING_PUNCTUATION.decode())}]|\A[^\W\d_]+\Z"
    ).search
    return (
        all(
            step in _WORD_LEVEL_NORMALIZERS
            for step in get_steps(tokenizer.normalizer, "normalizers")
        )
        and first_step in _WORD_PRE_TOKENIZERS
        and remaining_steps in ([], [_BYTE_LEVEL_PRE_TOKENIZER])
        and not getattr(tokenizer.model, "dropout", None)
        and not any(
            token.single_word or is_unsafe_token(str(token))
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _build_translation_table(tokenizer: Tokenizer) -> dict[int, str]:
    """Map Latin letters to their normalized, pre-tokenized form, so all-Latin words can go directly to the model."""
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    table = {ord("a"): "a"}
    for letter in _LATIN_LETTERS:
        normalized = (
            normalizer.normalize_str(letter) if normalizer is not None else letter
        )
        pieces = (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]
            if pre_tokenizer is not None
            else [normalized]
        )
        if len(pieces) == 1:
            table[ord(letter)] = pieces[0]
    return table
