"""Token ids of whole texts, with each distinct word encoded once per worker.

No merge of the supported tokenizers reaches across a boundary between a word
and the white space after it, so a text's ids are those of its words in turn.
Encoding only words not seen before takes a fraction of the time of encoding
running text.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Words an encoder remembers before it starts afresh; about 200 MB.
REMEMBERED = 1_000_000
#: Bytes of text to encode at once: enough that most words come up more than once.
BATCH_BYTES = 8 << 20

#: Words, the place in them of every word of the texts in turn, and how many of those lie before each text and in all.
Words = tuple[list[bytes], np.ndarray, np.ndarray]

_WHITE, _SIGNS = b"\t\n\v\f\r ", rb"""!"#$%&'()*+,-./:;<=>?@[\]^_`{|}~"""
#: What a byte must be followed by to end a word (1: white space, 2: a sign, 4: anything else in ASCII), and what it is itself.
_ENDS = bytes((b not in _WHITE) | (2 if b < 128 and chr(b).isalpha() else 0) | (4 if b in _WHITE[:-1] else 0) for b in range(256))
_STARTS = bytes(1 if b in _WHITE else (2 if b in _SIGNS else 0) | (4 if b < 128 else 0) for b in range(256))
#: Last but one bytes of the characters beyond ASCII that are white space.
_WIDE_WHITE = np.isin(np.arange(256), [0xC2, 0x80, 0x81, 0x9A])
_BREAKS = np.isin(np.arange(256), list(_WHITE[:-1]))
_MAY_BE_WHITE = np.isin(np.arange(256), [*_WHITE, *range(128, 256)])

#: Letters of the Latin, Greek and Cyrillic scripts, with at most one space before them: never cut before merging.
_LETTERS = re.compile("[ ]?[A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ϵЀ-ҁҊ-ԧ]+")
#: The character that stands for each byte in the vocabulary of a byte-level tokenizer.
_BYTE_SIGNS = np.arange(256, dtype="<u2")
_UNPRINTED = [*range(33), *range(127, 161), 173]
_BYTE_SIGNS[_UNPRINTED] = range(256, 256 + len(_UNPRINTED))


def _distinct(data: bytes, first: np.ndarray, lengths: list[int]) -> Words:
    """The words of joined texts that start where ``first`` is true and at every text."""
    bounds = np.r_[0, np.cumsum(lengths, dtype=np.int64)]
    first[bounds[:-1][np.diff(bounds) > 0]] = True
    at = np.flatnonzero(first)
    offsets = pa.py_buffer(np.r_[at, len(data)])
    found = pa.Array.from_buffers(pa.large_binary(), len(at), [None, offsets, pa.py_buffer(data)]).dictionary_encode()
    words = found.dictionary.to_numpy(zero_copy_only=False).tolist()
    return words, found.indices.to_numpy(), np.searchsorted(at, bounds)


def _joined(texts: list[bytes], kinds: int) -> tuple[bytes, np.ndarray]:
    """The texts as one and where words of it may start, by the given kinds of ends."""
    data = b"".join(texts)
    ends, starts = (np.frombuffer(data.translate(table), np.uint8) for table in (_ENDS, _STARTS))
    first = np.zeros(len(data), bool)
    first[1:] = ends[:-1] & starts[1:] & kinds
    return data, first


def bare_words(texts: list[bytes]) -> Words:
    """Words for a tokenizer that drops white space."""
    words, places, bounds = _distinct(*_joined(texts, 1), [len(text) for text in texts])
    return [word.strip() for word in words], places, bounds


def spaced_words(texts: list[bytes]) -> Words:
    """Distinct words with the white space before them, for a tokenizer that keeps white space.

    A word also ends between an ASCII letter and an ASCII sign, and a single line break
    or tab is a word of its own: no token spans these places.
    """
    data, first = _joined(texts, 7)
    at, codes = np.flatnonzero(first), np.frombuffer(data, np.uint8)
    # longer white space and such beyond ASCII stays with what follows it, as do some other signs
    before, last = codes[at - 2], codes[at - 1]
    first[at[np.where(last > 127, _WIDE_WHITE[before], _BREAKS[last] & _MAY_BE_WHITE[before])]] = False
    return _distinct(data, first, [len(text) for text in texts])


class _Slots(dict):
    """Numbers words in order of appearance and lists the new ones."""

    def __init__(self) -> None:
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        slot = self[word] = len(self)
        self.new.append(word)
        return slot


def _merges_letters_whole(definition: str) -> bool:
    """Whether a tokenizer passes a run of letters to its model as it is, with signs for bytes."""
    parts = json.loads(definition)
    cut = parts.get("pre_tokenizer") or {}
    return (
        parts.get("normalizer") is None
        and cut.get("type") == "ByteLevel"
        and cut.get("use_regex", True)
        and not cut.get("add_prefix_space", True)
        and all(token["special"] for token in parts.get("added_tokens", []))
    )


class Encoder:
    """Encodes batches of texts without special tokens; their strings are ordinary text."""

    def __init__(self, definition: str, split: Callable[[list[bytes]], Words]) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model if _merges_letters_whole(definition) else None
        self._split = split
        self._forget()

    def _forget(self) -> None:
        self._slots = _Slots()
        self._ids = pa.array([], pa.large_binary())

    def _learn(self) -> None:
        """Add the ids of new words. Runs of letters go to the tokenizer's model at once, others through all its steps."""
        if not self._slots.new:
            return
        new = self._slots.new
        words = [w.decode("utf-8", "replace") for w in new]
        whole = np.array([self._model is not None and _LETTERS.fullmatch(w) is not None for w in words])
        ids, counts = array("I"), []
        if whole.any():
            data = np.frombuffer(b"\0".join(compress(new, whole)), np.uint8)
            signs = _BYTE_SIGNS[data].tobytes().decode("utf-16-le").split(chr(_BYTE_SIGNS[0]))
            for tokens in map(self._model.tokenize, signs):
                ids.extend([token.id for token in tokens])
                counts.append(len(tokens))
        if not whole.all():
            found = self._tokenizer.encode(list(compress(words, ~whole)), is_pretokenized=True, add_special_tokens=False)
            ids.extend(found.ids)
            counts += np.bincount(np.array(found.word_ids, np.int64), minlength=len(words) - whole.sum()).tolist()
        offsets = 4 * np.r_[0, np.cumsum(counts, dtype=np.int64)]
        learned = pa.Array.from_buffers(pa.large_binary(), len(new), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
        # runs of letters come first there
        places = np.argsort(np.r_[np.flatnonzero(whole), np.flatnonzero(~whole)])
        self._ids = pa.concat_arrays([self._ids, learned.take(pa.array(places))])
        self._slots.new = []

    def encode(self, texts: list[bytes | None], end_id: int) -> list[np.ndarray]:
        """The ids of each text, followed by ``end_id``. A null text has only that one."""
        if len(self._slots) > REMEMBERED:
            self._forget()
        words, places, bounds = self._split([text or b"" for text in texts])
        end = np.array([end_id], np.uint32)
        if not words:
            return [end] * len(texts)
        slots = np.fromiter(map(self._slots.__getitem__, words), np.int64, len(words))
        self._learn()
        found = self._ids.take(pa.array(slots[places]))
        _, offsets, data = found.buffers()
        ids = np.frombuffer(data, np.uint32)
        cuts = (np.frombuffer(offsets, np.int64)[bounds] // 4).tolist()
        return [np.concatenate([ids[a:b], end]) for a, b in zip(cuts, cuts[1:], strict=False)]


def by_size(batch: pa.RecordBatch, column: str = "text", size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch where the bytes of ``column`` pass a multiple of ``size``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield batch.slice(a, b - a)


@lru_cache(maxsize=1)
def worker_encoder(definition: str, split: Callable[[list[bytes]], Words]) -> Encoder:
    """The encoder of this Python worker. Spark reuses its workers, so a task knows the words of those before it."""
    return Encoder(definition, split)
