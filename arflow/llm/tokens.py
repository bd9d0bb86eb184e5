"""Token ids of whole texts with a tokenizer file of the ``tokenizers`` package."""

from __future__ import annotations

import json
import string
from array import array
from codecs import charmap_decode

import regex
from tokenizers import Tokenizer, pre_tokenizers


class _Memory(dict):
    """Remembers what ``make`` returns for each key."""

    def __init__(self, make) -> None:
        super().__init__()
        self.make = make

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.make(key)
        return value


def _split_rule(path: str) -> str | None:
    """The pattern by which the file's pre-tokenizer finds words, if that is all it does before byte mapping."""
    with open(path, encoding="utf-8") as f:
        steps = (json.load(f).get("pre_tokenizer") or {}).get("pretokenizers") or [{}]
    plain = (len(steps) == 2 and steps[0].get("type") == "Split" and steps[0].get("behavior") == "Removed"
             and steps[0].get("invert") and steps[1].get("type") == "ByteLevel"
             and not steps[1].get("use_regex") and not steps[1].get("add_prefix_space"))
    return steps[0]["pattern"].get("Regex") if plain else None


class WordTokenizer:
    """Encodes texts to the ids that the tokenizer itself gives, as unsigned 32-bit ids in the byte order of the machine (little-endian on all that Spark supports).

    For tokenizers that drop white space and treat each word alone, the ids of a
    text are those of its blank-separated pieces in a row, so each piece is
    encoded once and remembered; the memory is emptied at ``capacity`` pieces.
    Other tokenizers encode every text as a whole, as do texts that may hold the
    name of a special token, which becomes that token.
    """

    def __init__(self, path: str, capacity: int = 400_000) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.capacity = capacity
        rule = _split_rule(path)
        self.find = regex.compile(rule).findall if rule else None
        # The tokenizer's own visible stand-ins for bytes, one for each.
        level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        visible = {}
        # One character for each byte that UTF-8 uses: single ones, trailing ones, then leading ones.
        for code in (*range(0xC0), *range(0xC0, 0x800, 0x40), *range(0x800, 0x10000, 0x800),
                     *range(0x10000, 0x110000, 0x10000)):
            if not 0xD800 <= code < 0xE000:
                visible.update(zip(chr(code).encode(), level.pre_tokenize_str(chr(code))[0][0]))
        self.visible = "".join(visible.get(b, "\ufffe") for b in range(256))
        self.words = _Memory(self._word)
        self.endings = _Memory(self._ending)
        self.pieces = _Memory(self._piece)

    def _word(self, word: str) -> bytes:
        shown = word if word.isascii() and word.isalpha() else charmap_decode(word.encode(), "strict", self.visible)[0]
        return array("I", [t.id for t in self.tokenizer.model.tokenize(shown)]).tobytes()

    def _ending(self, signs: str) -> bytes | None:
        """Ids of the punctuation after a word, if it makes a word of its own there."""
        return self.words[signs] if self.find("a" + signs) == ["a", signs] else None

    def _piece(self, piece: str) -> bytes:
        if not piece:
            return b""
        if not piece.isascii() and max(piece) >= "\u0250":
            # Beyond Latin letters, only the tokenizer itself knows its tables of character classes.
            return self._whole(piece)
        low = piece.lower()
        if low.isalpha():
            return self.words[low]
        stem = low.rstrip(string.punctuation)
        if stem.isalpha() and (ending := self.endings[low[len(stem):]]) is not None:
            return self.words[stem] + ending
        if not piece.isascii():
            low = self.tokenizer.normalizer.normalize_str(piece)
        return b"".join(map(self.words.__getitem__, self.find(low)))

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        low = text.lower()
        if self.find is None or any(name in low for name in self.special):
            return self._whole(text)
        if len(self.pieces) > self.capacity:
            self.pieces.clear()
            self.words.clear()
            self.endings.clear()
        text = text.replace("\n", " ").replace("\t", " ").replace("\r", " ")
        return b"".join(map(self.pieces.__getitem__, text.split(" ")))
