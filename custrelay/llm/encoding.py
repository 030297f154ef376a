"""Token ids of whole texts under a word-based byte-pair vocabulary.

The vocabulary folds case, drops white space and cuts words into runs of letters,
single digits and runs of other signs, each of which is merged on its own. So a
text's ids are those of its parts in a row, and ``Word`` or ``word,`` need no
merges once ``word`` is known. Parts of ASCII and Latin letters are encoded through
the merge table. Words with any other sign go through the ``tokenizers`` library,
whose ids both equal.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from functools import lru_cache
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from custrelay.llm.merging import MergeTable

# Parts of words whose ids a task remembers beyond those of its current texts.
REMEMBERED = 400_000
END_OF_WORD = "</w>"
# Letters whose lower case and composed form are single letters.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
# What only the library cuts right: any other sign, and the begin of a special token.
_OTHER = re.compile(rf"[^\t\n\r -~{_LETTERS}]|<\|")
# How the vocabulary cuts words, for all other texts in lower case.
_PARTS = re.compile(rf"[{_LETTERS}]+|'(?:[stmd]|re|ve|ll)|[0-9]|[^\s0-9{_LETTERS}]+")
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class WordEncoder:
    """Ids of texts as little-endian unsigned 32-bit numbers, without added special tokens."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.library = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            settings = json.load(f)
        model, vocabulary = settings["model"], settings["model"]["vocab"]
        steps = [n["type"] for n in (settings["normalizer"] or {}).get("normalizers", [])]
        cuts = [c.get("pattern") for c in (settings["pre_tokenizer"] or {}).get("pretokenizers", [])]
        if model.get("end_of_word_suffix") != END_OF_WORD or steps != ["NFC", "Replace", "Lowercase"] \
                or cuts != [{"Regex": _PATTERN}, None]:
            raise ValueError("needs a vocabulary with word ends that folds case and cuts words as described above")
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.table = MergeTable([(vocabulary[a], vocabulary[b], rank, vocabulary[a + b])
                                 for rank, (a, b) in enumerate(merges)], max(vocabulary.values()) + 1)
        # symbols of each byte inside a word and at its end
        letters = "".join(map(chr, range(0x21, 0x100)))
        names = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(letters)[0][0]
        self.inside, self.last = np.full(256, -1, np.int64), np.full(256, -1, np.int64)
        for byte, name in zip(letters.encode(), names):
            self.inside[byte], self.last[byte] = vocabulary[name], vocabulary[name + END_OF_WORD]
        self.forget()

    def forget(self) -> None:
        """Drop all remembered parts, which take most of an encoder's memory."""
        self._remember([], np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, "<u4"))

    def _remember(self, parts: list[str], starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Part i has the ids ``ids[starts[i]:starts[i] + sizes[i]]``; a part that is looked up first gets the next number."""
        self.parts: dict[str, int] = defaultdict(count(len(parts)).__next__, zip(parts, range(len(parts))))
        self.starts, self.sizes, self.ids = starts, sizes, ids

    def _merge(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts in a row, and how many each has."""
        raw = [p.encode() for p in parts]
        data = np.frombuffer(b"".join(raw), np.uint8)
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = self.inside[data]
        ends = np.cumsum(sizes) - 1
        symbols[ends] = self.last[data[ends]]
        symbols, owner = self.table.merge(symbols, np.repeat(np.arange(len(raw)), sizes))
        return symbols, np.bincount(owner, minlength=len(raw))

    def _cut(self, text: str, others: set[str]) -> list[str]:
        """Parts in lower case; words that only the library cuts right stay whole and are put in ``others``."""
        parts = []
        for word in text.replace("\n", " ").split(" "):
            if _OTHER.search(word):
                parts.append(word)
                others.add(word)
            else:
                parts += _PARTS.findall(word.lower())
        return parts

    def _learn(self, new: list[str], others: set[str]) -> None:
        """Append the ids of parts that have just got their numbers."""
        whole = np.fromiter((p in others for p in new), bool, len(new))
        sizes, found = np.zeros(len(new), np.int64), []
        if not whole.all():
            ids, sizes[~whole] = self._merge([p for p in new if p not in others])
            found.append(ids)
        if whole.any():
            encoded = [e.ids for e in self.library.encode_batch_fast([p for p in new if p in others], add_special_tokens=False)]
            sizes[whole] = [len(ids) for ids in encoded]
            found += [np.array(ids, np.int64) for ids in encoded]
        order = np.argsort(whole, kind="stable")  # as the ids stand in ``found``
        starts = np.zeros(len(new), np.int64)
        starts[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        self.starts, self.sizes = np.append(self.starts, starts), np.append(self.sizes, sizes)
        self.ids = np.concatenate([self.ids, *(ids.astype("<u4") for ids in found)])

    def _ids_of(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of numbered parts in a row, and where each part ends."""
        sizes = self.sizes[parts]
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(self.starts[parts] - ends + sizes, sizes) + np.arange(sizes.sum())], ends

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids, 4 bytes each; many texts together cost less than one by one."""
        others: set[str] = set()
        known, number, rows = len(self.parts), self.parts.__getitem__, []
        odd = pc.match_substring_regex(pa.array(texts, pa.large_string()), _OTHER.pattern).to_pylist()
        for text, has_others in zip(texts, odd):
            cut = self._cut(text, others) if has_others else _PARTS.findall(text.lower())
            rows.append(np.fromiter(map(number, cut), np.int64, len(cut)))
        if len(self.parts) > known:
            self._learn(list(islice(self.parts, known, None)), others)
        parts = np.concatenate([np.zeros(0, np.int64), *rows])
        ids, ends = self._ids_of(parts)
        borders = 4 * np.append(0, ends)[np.cumsum([0, *map(len, rows)])]
        data = ids.tobytes()
        if len(self.parts) > REMEMBERED:
            kept = np.unique(parts)
            names, (ids, ends) = list(self.parts), self._ids_of(kept)
            self._remember([names[i] for i in kept.tolist()], ends - self.sizes[kept], self.sizes[kept], ids)
        return [data[a:b] for a, b in zip(borders.tolist(), borders[1:].tolist())]


@lru_cache(maxsize=2)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of a tokenizer file; each Python worker loads it once."""
    return WordEncoder(tokenizer_file)
