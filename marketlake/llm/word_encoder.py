"""Fast encoding with tokenizers that drop white space and mark word ends.

Such a tokenizer encodes every word on its own, so each distinct word has to be encoded
only once for many texts. The ids are those that the library gives for the whole text.
"""

from __future__ import annotations

import json
import unicodedata

import numpy as np
import regex
from tokenizers import Tokenizer, normalizers, pre_tokenizers

_KEPT_WORDS = 4_000_000
_UNITS_AT_ONCE = 2_000


class WordEncoder:
    """Encodes texts to the bytes of their ids, as little-endian unsigned 32-bit integers.

    Words are kept between calls, up to a fixed number. Tokenizers of another kind
    are applied to whole texts.
    """

    def __init__(self, tokenizer_file: str):
        with open(tokenizer_file, encoding="utf-8") as file:
            layout = json.load(file)
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.encode_special_tokens = True
        suffix = layout["model"].get("end_of_word_suffix")
        steps = [n["type"] for n in (layout.get("normalizer") or {}).get("normalizers", [])]
        splits = [p for p in (layout.get("pre_tokenizer") or {}).get("pretokenizers", []) if p["type"] == "Split"]
        self.by_word = bool(suffix) and steps == ["NFC", "Replace", "Lowercase"] and len(splits) == 1 and splits[0]["invert"]
        if self.by_word:
            self.units_in = regex.compile(splits[0]["pattern"]["Regex"]).findall
            self.tokenizer.normalizer = normalizers.Sequence([])
            # Units come here already cut, so the costly pattern need not run again.
            self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
                pre_tokenizers.Split(" ", "removed"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
            vocabulary = layout["model"]["vocab"]
            self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends_word[[i for piece, i in vocabulary.items() if piece.endswith(suffix)]] = True
        self.words: dict[str, bytes] = {}
        self.units: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if not self.by_word:
            encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(e.ids, "<u4").tobytes() for e in encoded]
        if len(self.words) > _KEPT_WORDS:
            self.words, self.units = {}, {}
        # The library lower-cases letter by letter; Python would look at a capital sigma's neighbours.
        split = [unicodedata.normalize("NFC", t).replace("Σ", "σ").lower().replace("\n", " ").split(" ") for t in texts]
        self._learn(set().union(*split).difference(self.words))
        ids_of = self.words.__getitem__
        return [b"".join(map(ids_of, words)) for words in split]

    def _learn(self, words: set[str]) -> None:
        whole = [w for w in words if w.isalpha()]
        parts = {w: self.units_in(w) for w in words.difference(whole)}
        new = list(set(whole).union(*parts.values()).difference(self.units))
        groups = [" ".join(new[i:i + _UNITS_AT_ONCE]) for i in range(0, len(new), _UNITS_AT_ONCE)]
        ids = [np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False)]
        if ids:
            together = np.concatenate(ids)
            ends = (4 * (np.flatnonzero(self.ends_word[together]) + 1)).tolist()
            data = together.tobytes()
            self.units.update(zip(new, [data[i:j] for i, j in zip([0, *ends], ends)], strict=True))
        ids_of = self.units.__getitem__
        self.words.update(zip(whole, map(ids_of, whole)))
        self.words.update({w: b"".join(map(ids_of, units)) for w, units in parts.items()})
