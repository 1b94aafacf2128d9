"""Token ids of whole texts by a published tokenizer file, with the words seen so far remembered.

Byte-pair encoding works within the pieces that a tokenizer's split pattern makes, and no piece
runs across a single white-space character between two others. Text is therefore cut there, each
distinct piece is encoded once, and texts with longer runs of white space are encoded whole.
New pieces are encoded many at a time, with a mark between them whose id shows where each one ends.

Punctuation at the end of a word is a piece of its own after a letter or digit, so both are
remembered apart. New words of letters only go straight to the tokenizer's model, in the spelling
that its normalizer and split pattern give them.
"""

from __future__ import annotations

import os
import re
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Memory for new words with their ids before the older ones are dropped; those in use are kept.
CACHED_BYTES = 48 << 20

# What Python needs for a remembered word besides its characters and ids.
WORD_BYTES = 140

# Stands between pieces that are encoded together, and how many that are.
MARK, TOGETHER = "|", 32

_PLAIN = re.compile(rf"[^\s{MARK}]+")

# Latin letters, none of which combines with another.
_LETTERS = [c for c in map(chr, range(0x250)) if c.isalpha()]


def _strings(texts: pa.Array) -> list[str]:
    return texts.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids. Strings that look like special
    tokens are ordinary text."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.inner: dict[str, bytes | None] = {}
        self.first: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}
        self.held = 0
        alone, marked = (self.tokenizer.encode(t, add_special_tokens=False).ids for t in ("a", f"a {MARK}"))
        self.mark = marked[-1] if marked[:-1] == alone else None
        self._prepare_letters()

    def _split(self, text: str) -> list[str]:
        """The pieces of a text as the model gets them."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in splitter.pre_tokenize_str(text)] if splitter else [text]

    def _prepare_letters(self) -> None:
        """Finds how the model gets each letter, and which punctuation is parted from what it follows."""
        from tokenizers import Tokenizer, pre_tokenizers

        self.model = Tokenizer(self.tokenizer.model)
        self.model.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(" ")
        self.any_case = self._split(string.ascii_uppercase) == self._split(string.ascii_lowercase)
        self.word_start = self._split(" a")[0].removesuffix("a")
        start, self.spelling = f"{self.word_start}a", {}
        for letter in _LETTERS:
            piece, *more = self._split(f" a{letter}a")
            if not more and " " not in piece and piece.startswith(start) and piece.endswith("a"):
                self.spelling[ord(letter)] = piece[len(start) : -1]
        usable = self.spelling if self.mark is not None else {}
        letters = "".join(map(chr, usable))
        self.letters_only = re.compile(f"[{letters}]+" if letters else "(?!)").fullmatch
        ends = [self._split(f" {c}") for c in "a1"]
        self.parted = "".join(
            c for c in string.punctuation if [self._split(f" {x}{c}") for x in "a1"] == [e + self._split(c) for e in ends]
        )
        self.before_parted = f"[0-9{letters}]$"

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, dtype="<u4").tobytes() for x in found]

    def _encoded_together(self, pieces: list[str], lead: str = "") -> list[bytes]:
        """The ids of pieces that begin with white space, each after ``lead``, and don't hold the mark."""
        between, end = f" {MARK}{lead}", f" {MARK}"
        groups = [pieces[i : i + TOGETHER] for i in range(0, len(pieces), TOGETHER)]
        texts = [lead + between.join(group) + end for group in groups]
        return self._between_marks(self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def _encoded_letters(self, words: list[str]) -> list[bytes]:
        """The ids of words of letters only, each after a space."""
        start = self.word_start
        between, end = f" {start}{MARK} {start}", f" {start}{MARK}"
        groups = [" ".join(words[i : i + TOGETHER]) for i in range(0, len(words), TOGETHER)]
        texts = [start + group.translate(self.spelling).replace(" ", between) + end for group in groups]
        return self._between_marks(self.model.encode_batch_fast(texts, add_special_tokens=False))

    def _between_marks(self, encoded: list) -> list[bytes]:
        numbers = np.array([i for x in encoded for i in x.ids], dtype="<u4")
        ids, ends = numbers.tobytes(), (np.flatnonzero(numbers == self.mark) * 4).tolist()
        return [ids[start:end] for start, end in zip([0, *(e + 4 for e in ends)], ends)]

    def _learn(self, table: dict[str, bytes | None], words: set[str], lead: str) -> None:
        new = words.difference(table)  # costs as much as the new text, however many words are known
        found = {word: self.older[word] for word in filter(self.older.__contains__, new)} if lead else {}
        new.difference_update(found)
        letters = list(filter(self.letters_only, new)) if lead else []
        found.update(zip(letters, self._encoded_letters(letters), strict=True))
        new.difference_update(letters)
        plain = list(filter(_PLAIN.fullmatch, new)) if lead and self.mark is not None else []
        found.update(zip(plain, self._encoded_together(plain, lead), strict=True))
        together, alone = [], []
        for word in new.difference(plain):
            breaks = word[:1] == "\n"
            body = word[1:] if breaks else word
            if body != body.strip() or (lead and not body):
                found[word] = None
            else:
                fits = self.mark is not None and (breaks or lead) and MARK not in body
                (together if fits else alone).append((word, word if breaks else lead + word))
        for some, encoded in ((together, self._encoded_together), (alone, self._encoded)):
            found.update(zip((word for word, _ in some), encoded([piece for _, piece in some]), strict=True))
        table.update(found)
        self.held += WORD_BYTES * len(found) + sum(map(len, found)) + sum(map(len, filter(None, found.values())))

    def _ids_of_words(self, words: pa.Array) -> list[bytes | None]:
        """The ids of distinct words that follow a space; None where the neighbours matter."""
        bodies = pc.ascii_rtrim(words, characters=self.parted)
        bodies = pc.if_else(pc.match_substring_regex(bodies, self.before_parted), bodies, words)
        n_after = pc.subtract(pc.binary_length(words), pc.binary_length(bodies)).to_numpy()
        ended = np.flatnonzero(n_after)
        after = [word[-n:] for word, n in zip(_strings(words.take(ended)), n_after[ended].tolist(), strict=True)]
        coded = bodies.dictionary_encode()
        distinct = _strings(coded.dictionary)
        self._learn(self.inner, set(distinct), " ")
        self._learn(self.first, set(after), "")
        ids = list(map(self.inner.__getitem__, distinct))
        ids = list(map(ids.__getitem__, coded.indices.to_numpy().tolist()))
        for i, end in zip(ended.tolist(), after, strict=True):
            ids[i] = None if ids[i] is None else ids[i] + self.first[end]
        return ids

    def encode(self, texts: list[str] | pa.Array) -> list[bytes]:
        """The ids of each text; there are no nulls among them."""
        if not len(texts):
            return []
        if self.held > CACHED_BYTES:
            self.older, self.inner, self.first, self.held = self.inner, {}, {}, 0
        texts = pa.array(texts, pa.string()) if isinstance(texts, list) else texts
        texts = texts.cast(pa.large_string())
        spaced = pc.replace_substring(texts, "\n", " \n")
        # Lower case comes second: of a slice that was cast, Arrow's ascii_lower gives wrong bytes.
        cut = pc.split_pattern(pc.ascii_lower(spaced) if self.any_case else spaced, " ")
        bounds, words = cut.offsets.to_numpy(), cut.values.dictionary_encode()
        firsts = _strings(cut.values.take(cut.offsets[:-1]))
        self._learn(self.first, set(firsts), "")
        ids = self._ids_of_words(words.dictionary) + list(map(self.first.__getitem__, firsts))

        at = words.indices.to_numpy().copy()
        at[bounds[:-1]] = np.arange(len(words.dictionary), len(ids))
        whole = np.logical_or.reduceat(np.array([x is None for x in ids])[at], bounds[:-1])
        known = [x or b"" for x in ids]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts, n = (np.cumsum(sizes) - sizes)[at], sizes[at]
        ends = np.cumsum(n)
        places = np.repeat(starts - ends + n, n) + np.arange(ends[-1])
        found = np.frombuffer(b"".join(known), dtype="<u4")[places].tobytes()
        stops = (4 * ends[bounds[1:] - 1]).tolist()
        out = [found[start:stop] for start, stop in zip([0, *stops], stops)]
        odd = np.flatnonzero(whole)  # a word with white space at its edge: its neighbours matter
        for i, some in zip(odd.tolist(), self._encoded(_strings(texts.take(odd))), strict=True):
            out[i] = some
        return out


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """This process's encoder for a tokenizer file, kept from task to task."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
