"""BPE ids from the tokenizers library, encoding each repeated unit of text once."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from functools import lru_cache
from itertools import chain, filterfalse, pairwise
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Units kept by one encoder, about 200 MB.
MAX_UNITS = 1_000_000
#: Longer units are encoded but not kept.
MAX_UNIT_CHARS = 100
#: Units that are new are joined to texts of this many before they are encoded.
_TOGETHER = 200
_STOPS = (",", ".")
#: Stands for the end of a text after a space.
_LAST_SPACE = "  "
#: How byte-level vocabularies write a space.
_SPACE = "Ġ"


@lru_cache(maxsize=4)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer stored at ``path``, without truncation and padding; one per process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class UnitEncoder:
    """Encodes texts as the tokenizer at ``path`` does without special tokens added.

    Ids are returned as bytes, four little-endian bytes an id. A text is cut at
    its spaces, and what a unit encodes to is kept for the next texts of the same
    process, up to ``MAX_UNITS``. This is exact for tokenizers that cut a text
    into words, numbers and punctuation before merging: none of these reaches
    from the left over a space that stands alone, or from a letter to a comma or
    full stop, and what follows is read as if the text began there. A text in
    which white space stands beside a space is encoded whole.
    """

    def __init__(self, path: str):
        self.tokenizer = load_tokenizer(path)
        vocabulary = self.tokenizer.get_vocab()
        #: For each id, whether its token begins with a space; None if the tokenizer leaves spaces out.
        self.spaced: np.ndarray | None = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.spaced[[i for token, i in vocabulary.items() if token[:1] == _SPACE]] = True
        if self.spaced[self.tokenizer.encode(" a b", add_special_tokens=False).ids].sum() != 2:
            self.spaced = None
        self.always = {" ": b"", _LAST_SPACE: self.encode_whole(" ")}
        self.known: dict[str, bytes | None] = dict(self.always)
        self.stops = {stop: self.encode_whole(stop) for stop in _STOPS}

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        split = [f" {text}".split(" ")[1:] for text in texts]
        for units in split:
            if not units[-1] and len(units) > 1:
                units[-1] = _LAST_SPACE
            units[0] = f" {units[0]}"  # a space in front marks a text's first unit, which has none before it
        long = self._learn(set().union(*split))
        known, out = self.known, []
        for text, units in zip(texts, split, strict=True):
            try:
                out.append(b"".join(map(known.__getitem__, units)))
            except TypeError:  # None: white space stands beside a space
                out.append(self.encode_whole(text))
        self._forget(long, split)
        return out

    def encode_many(self, texts: Sequence[str]) -> list[bytes]:
        """The same as ``encode``: faster for many or long texts, slower for a few short ones.

        Arrow cuts the texts and finds their distinct units, so that each of these is
        looked up once, and puts the ids together. A line's first word is a unit too,
        with the line ends before it.
        """
        lines = [text.replace("\n", " \n").replace("\n \n", "\n\n").replace("\n \n", "\n\n") for text in texts]
        cuts = [line.rstrip(" \n").partition(" ") for line in lines]
        heads = [f" {head}" for head, _, _ in cuts]
        rests = pc.split_pattern(pa.array([rest if space else None for _, space, rest in cuts], pa.large_string()), " ")
        units = rests.flatten().dictionary_encode()
        keys = [f" {key}" if key[:1] == "\n" else key for key in units.dictionary.to_numpy(zero_copy_only=False).tolist()]
        long = self._learn([*keys, *set(heads).difference(keys)])
        known, out = self.known, []
        ids = pa.array(list(map(known.__getitem__, keys)), pa.large_binary()).take(units.indices)
        places = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(rests), 0)))
        ends = np.append(0, np.cumsum(pc.fill_null(pc.binary_length(ids), 0)))[places].tolist()
        unknown = np.append(0, np.cumsum(ids.is_null()))[places].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        others = []
        for i, (text, head) in enumerate(zip(texts, map(known.__getitem__, heads), strict=True)):
            if head is None or unknown[i] < unknown[i + 1]:  # white space stands beside a space or before a line end
                others.append(i)
                out.append(b"")
            else:
                end = text[len(text.rstrip(" \n")) :]
                out.append(b"".join((head, data[ends[i] : ends[i + 1]], self.encode_whole(end) if end else b"")))
        self._forget(long, [keys, heads])
        for i in others:
            out[i] = self.encode([texts[i]])[0]
        return out

    def encode_whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    def _learn(self, keys: Iterable[str]) -> list[str]:
        """Make distinct ``keys`` known, as None if white space stands beside a space there; returns those too long to keep."""
        known = self.known
        fresh = list(filterfalse(known.__contains__, keys))
        first, later, stopped = [], [], []
        for key in fresh:
            if not key or key.strip() != key:
                known[key] = None
                if key[:1] == " " and not key[-1].isspace():
                    first.append(key)
            elif key[-1] in _STOPS and key[-2:-1].isalpha():
                stopped.append(key)
            else:
                later.append(key)
        found = self.tokenizer.encode_batch_fast([key[1:] for key in first], add_special_tokens=False)
        known.update((key, np.array(e.ids, dtype="<u4").tobytes()) for key, e in zip(first, found, strict=True))
        later = list(dict.fromkeys([*later, *filterfalse(known.__contains__, (key[:-1] for key in stopped))]))
        for i in range(0, len(later), _TOGETHER):
            self._encode_units(later[i : i + _TOGETHER])
        known.update((key, known[key[:-1]] + self.stops[key[-1]]) for key in stopped)
        return [key for key in chain(fresh, later) if len(key) > MAX_UNIT_CHARS]

    def _encode_units(self, keys: list[str]) -> None:
        """Encode units without white space at their ends, as one text."""
        text = " " + " ".join(keys)
        if self.spaced is None:
            found = self.tokenizer.encode(text, add_special_tokens=False)
            ids = np.array(found.ids, dtype="<u4")
            ends = np.cumsum([len(key) + 1 for key in keys])
            cuts = [0, *np.searchsorted([start for start, _ in found.offsets], ends).tolist()]
        else:  # no offsets needed: each unit begins with the only space in it
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")
            cuts = [*np.flatnonzero(self.spaced[ids]).tolist(), len(ids)]
        data = ids.tobytes()
        self.known.update((key, data[4 * a : 4 * b]) for key, (a, b) in zip(keys, pairwise(cuts), strict=True))

    def _forget(self, long: list[str], latest: Iterable[Sequence[str]]) -> None:
        """Drop ``long`` units and, if too many are known, go on with those of the ``latest`` texts."""
        for key in long:
            self.known.pop(key, None)
        if len(self.known) > MAX_UNITS:
            self.known = self.always | {key: self.known[key] for keys in latest for key in keys if key in self.known}


@lru_cache(maxsize=4)
def unit_encoder(path: str) -> UnitEncoder:
    """The process's encoder for the tokenizer at ``path``, shared by its tasks."""
    return UnitEncoder(path)
