"""Encode word-sized chunks of text to token IDs with the ``tokenizers`` library."""

import json
from array import array

from tokenizers import Tokenizer

from wardtally.llm.vocabularies import require_chunkable

ID_BYTES = 4

# Letters in the Latin blocks never combine with adjacent ones, so each is normalised independently.
_LATIN_LETTERS = [letter for letter in map(chr, range(0x250)) if letter.isalpha()]


class ChunkEncoder:
    """Encodes a chunk to token IDs, packed as little-endian 32-bit integers.

    Normalisation and pre-tokenization take four times as long as the merge step. Their output is
    therefore precomputed per Latin letter, and words made of those letters go straight to the model.
    """

    def __init__(self, definition_json: str):
        definition = json.loads(definition_json)
        require_chunkable(definition)
        self._tokenizer = Tokenizer.from_str(definition_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._merge = self._tokenizer.model.tokenize

        probe_words = {
            letter: self._as_one_word(f"a{letter}a") for letter in _LATIN_LETTERS
        }
        self._spellings = {
            ord(letter): word[1:-1] for letter, word in probe_words.items() if word
        }
        self._letters = frozenset(map(chr, self._spellings))
        prefixed_words = {
            space: self._as_one_word(f"{space}a") for space in ("", " ", "\n")
        }
        self._prefixes = {
            space: word[:-1] for space, word in prefixed_words.items() if word
        }
        if any(
            token["content"].strip().isalpha() for token in definition["added_tokens"]
        ):
            self._prefixes = {}

    def __call__(self, chunk: str) -> bytes:
        word = chunk.lstrip()
        prefix = self._prefixes.get(chunk.removesuffix(word))
        if prefix is not None and word and self._letters.issuperset(word):
            ids = [
                token.id
                for token in self._merge(prefix + word.translate(self._spellings))
            ]
        else:
            ids = self._tokenizer.encode(chunk, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _as_one_word(self, text: str) -> str | None:
        if normalizer := self._tokenizer.normalizer:
            text = normalizer.normalize_str(text)
        words = self._tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return words[0][0] if len(words) == 1 else None
