"""Subword token ids of whole texts, with a word cache in front of the tokenizer.

White space always separates tokens, so a text's ids are those of its words in
order. Each Python worker keeps the ids of the words it has met; only new words
reach the tokenizer. The cache is emptied when it is full.
"""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer

CACHED_WORDS = 500_000

# Text of these characters is lower-cased and split here as the tokenizer file's own
# normalizer and pattern do; any other word goes through the whole tokenizer.
_PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\w\s]|_)+")


def _byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class WordTokenizer(dict):
    """Word -> ids as little-endian 32-bit bytes, for a lower-casing tokenizer whose words end at white space.

    A special token written out in a text gets its own id, as in a plain call of the tokenizer.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole = Tokenizer.from_str(definition)
        special = "|".join(map(re.escape, (t.content for t in self.whole.get_added_tokens_decoder().values())))
        self.special = re.compile(special or r"(?!)", re.IGNORECASE)
        self.model = self.whole.model
        self.letters = _byte_letters()

    def __missing__(self, word: str) -> bytes:
        if not _PLAIN.fullmatch(word) or self.special.search(word):
            ids = self.whole.encode(word, add_special_tokens=False).ids
        elif (pieces := _PIECES.findall(word.lower())) == [word]:
            written = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.model.tokenize(written)]
        else:
            ids = array("I", b"".join([self[piece] for piece in pieces]))
        self[word] = found = array("I", ids).tobytes()
        return found

    def encode(self, text: str) -> bytes:
        """The ids of a whole text."""
        if len(self) > CACHED_WORDS:
            self.clear()
        words = text.lower().split() if _PLAIN.fullmatch(text) and not self.special.search(text) else re.split("[ \t-\r]+", text)
        return b"".join(map(self.__getitem__, words))


_loaded: dict[int, WordTokenizer] = {}


def word_tokenizer(definition: str) -> WordTokenizer:
    """The worker's tokenizer for this definition (the text of its JSON file), made once."""
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = WordTokenizer(definition)
    return _loaded[key]
