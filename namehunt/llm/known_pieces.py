"""Fast encoding of many texts with a byte-pair vocabulary, by remembering the pieces that texts consist of.

Texts are cut where a token always ends: before white space and its last character,
after a line break, and between a letter and a punctuation mark.  The ids of a text are
those of its pieces.  All pieces of many texts are looked up at once in a table with
one place for each hash, where newer pieces take the place of older ones.  Only the
pieces that are not found there are encoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tokenizers
from tokenizers.pre_tokenizers import CharDelimiterSplit

from namehunt.llm.byte_text import byte_batches
from namehunt.llm.shingles import mixed

#: White space and punctuation of ASCII, and its letters.
_SPACE, _MARK, _LETTER = (np.zeros(256, bool) for _ in range(3))
_SPACE[[32, *range(9, 14)]] = True
_MARK[[b for b in range(33, 127) if not chr(b).isalnum()]] = True
_LETTER[[b for b in range(128) if chr(b).isalpha()]] = True
#: Letters that every Unicode version knows, without those that change in number when lower-cased.
LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-įı-ſ"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in the vocabulary: itself if it can be seen, else one from 256 on."""
    seen = [b for b in range(256) if chr(b).isprintable() and b != 32]
    return {b: chr(b) for b in seen} | {b: chr(256 + n) for n, b in enumerate(sorted({*range(256)} - {*seen}))}


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Marks the bytes before which a token always ends."""
    space, mark = _SPACE[data], _MARK[data]
    starts = np.zeros(len(data), bool)
    starts[1:] = (space[1:] & ~space[:-1]) | (~space[1:] & space[:-1] & (data[:-1] != 32))
    starts[1:-1] |= space[1:-1] & space[:-2] & ~space[2:]  # the last one before a word is not part of a run
    # À to ÿ but for × and ÷ are two bytes, of which the first is 0xC3.
    accented = (data[:-2] == 0xC3) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
    starts[1:] |= mark[1:] & _LETTER[data[:-1]]
    starts[2:] |= mark[2:] & accented
    return starts


class KnownPieces:
    """Ids of texts, as the library gives them without adding any."""

    #: Places in the table, the most bytes of a piece in it, and the ids after which it is emptied.
    SLOTS, LONGEST, MOST_IDS = 1 << 20, 31, 1 << 23
    #: One token before merging: letters with or without a space before them, or punctuation.
    WORD = re.compile(f" ?[{LETTERS}]+|[!-/:-@\\[-`{{-~]+")
    #: Texts with other white space are encoded whole, as it can form a token with spaces.
    WHOLE = re.compile("[\x85\xa0  -     　]")

    def __init__(self, vocabulary: bytes):
        self.tokenizer = tokenizers.Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        model = self.tokenizer.model
        # The library's own memory of words is of no use here, as it never meets a piece twice.
        model._resize_cache(0)
        self.merges = tokenizers.Tokenizer(model)
        self.merges.pre_tokenizer = CharDelimiterSplit("\n")
        self.letters = byte_letters() | {10: "\n"}
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab(with_added_tokens=False).items():
            self.lengths[number] = len(token.removesuffix("</w>"))
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros((4, self.SLOTS), np.uint64)
        self.begin, self.count = np.zeros(self.SLOTS, np.int64), np.zeros(self.SLOTS, np.int64)
        self.ids, self.used = np.zeros(self.MOST_IDS, "<u4"), 0

    def is_whole(self, text: str) -> bool:
        """Whether the text has to be encoded as a whole."""
        return any(token in text for token in self.special) or bool(
            self.WHOLE and not text.isascii() and self.WHOLE.search(text))

    def library_ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        for encoded in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(encoded.ids, "<u4")

    def word_ids(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that stand on lines of their own, and how many each has."""
        lines = words.encode().decode("latin-1").translate(self.letters)
        encoded, = self.merges.encode_batch_fast([lines], add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4")
        ends = np.cumsum([len(line) for line in lines.split("\n")])
        return ids, np.diff(np.searchsorted(np.cumsum(self.lengths[ids]), ends) + 1, prepend=0)

    def learn(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the pieces and keep their ids; returns where those of each piece begin, and how many there are."""
        is_word = np.array([self.WORD.fullmatch(piece) is not None for piece in pieces], bool)
        counts, found = np.zeros(len(pieces), np.int64), []
        if is_word.any():
            ids, counts[is_word] = self.word_ids("\n".join(p for p, word in zip(pieces, is_word) if word))
            found.append(ids)
        if not is_word.all():
            other = list(self.library_ids([p for p, word in zip(pieces, is_word) if not word]))
            counts[~is_word] = [len(ids) for ids in other]
            found += other
        order, begins = np.argsort(~is_word, kind="stable"), np.zeros(len(pieces), np.int64)
        begins[order] = self.used + np.cumsum(counts[order]) - counts[order]
        end = self.used + int(counts.sum())
        if end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(end, len(self.ids)), "<u4")])
        self.ids[self.used:end] = np.concatenate(found)
        self.used = end
        return begins, counts

    def look_up(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each piece, where its ids begin and how many there are."""
        padded = np.concatenate([data, np.zeros(32, np.uint8)])
        words = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        keys = []
        for k in range(4):
            inside = np.clip(sizes - 8 * k, 0, 8).astype(np.uint64)
            # A shift by 64 bits is undefined, so it is done in two steps.
            unused = (np.uint64(8) - inside) * np.uint64(4)
            key = words[np.minimum(starts + 8 * k, len(data))]
            keys.append(key << unused << unused >> unused >> unused)
        short = sizes <= self.LONGEST
        keys[3] |= sizes.astype(np.uint64) << np.uint64(56)
        hashes = mixed(keys[0] ^ mixed(keys[1] ^ mixed(keys[2] ^ mixed(keys[3]))))
        slots = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        known = short.copy()
        for own, key in zip(self.keys, keys):
            known &= own[slots] == key
        begins, counts = self.begin[slots], self.count[slots]
        new = np.flatnonzero(~known & short)
        _, first, place = np.unique(hashes[new], return_index=True, return_inverse=True)
        same = np.ones(len(new), bool)
        for key in keys:
            same &= key[new] == key[new[first]][place]
        # Long pieces, and those that only share a hash, are encoded each time.
        alone = np.concatenate([np.flatnonzero(~short), new[~same]])
        first = new[first]
        chosen = np.concatenate([first, alone])
        if len(chosen):
            joined = data.tobytes()
            ends = starts + sizes
            found = self.learn([joined[a:b].decode() for a, b in zip(starts[chosen].tolist(), ends[chosen].tolist())])
            for result, own, learnt in zip((begins, counts), (self.begin, self.count), found):
                own[slots[first]] = learnt[:len(first)]
                result[new] = learnt[:len(first)][place]
                result[alone] = learnt[len(first):]
            for own, key in zip(self.keys, keys):
                own[slots[first]] = key[first]
        return begins, counts

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        whole = [self.is_whole(text) for text in texts]
        done = 0
        for data, bounds in byte_batches("" if alone else text for text, alone in zip(texts, whole)):
            if self.used > self.MOST_IDS:
                self.forget()
            marks = piece_starts(data)
            marks[bounds[:-1]] = marks[bounds - 1] = True  # a line feed stands between two texts
            starts = np.flatnonzero(marks)
            begins, counts = self.look_up(data, starts, np.diff(starts, append=len(data)))
            counts[np.searchsorted(starts, bounds - 1)] = 0
            ends = np.cumsum(counts)
            ids = self.ids[np.arange(ends[-1]) + np.repeat(begins - ends + counts, counts)]
            before = np.concatenate([[0], ends])[np.searchsorted(starts, bounds)].tolist()
            for start, end in zip(before[:-1], before[1:]):
                yield next(self.library_ids([texts[done]])) if whole[done] else ids[start:end]
                done += 1


class KnownWords(KnownPieces):
    """The same for a vocabulary that lower-cases texts and drops white space."""

    WHOLE = None

    def word_ids(self, words: str) -> tuple[np.ndarray, np.ndarray]:
        return super().word_ids(words.lower().replace(" ", ""))


@lru_cache(maxsize=1)
def load_pieces(vocabulary: bytes, kind: type[KnownPieces] = KnownPieces) -> KnownPieces:
    """The pieces that this Python worker knows of a vocabulary."""
    return kind(vocabulary)
