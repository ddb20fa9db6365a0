"""Words of whole Arrow text columns, found with NumPy on the UTF-8 bytes.

Every separator used here is a single ASCII byte, so words can be cut on the
bytes of a column at once: no Python object is made per word, and a word is
known by its index in the batch's dictionary.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Text bytes handled at once in a task; one longer document is still handled whole.
CHUNK_BYTES = 8 << 20


#: A-Z lower-cased, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _bytes_but(separators: Iterable[int]) -> np.ndarray:
    out = np.ones(256, dtype=bool)
    out[list(separators)] = False
    return out


#: Words are runs of letters and digits; every character beyond ASCII counts as a letter.
ALPHANUMERIC = _bytes_but([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Words are runs of anything but white space.
SPACED = _bytes_but([0x20, *range(0x09, 0x0E)])
#: Phrases end at punctuation marks and line breaks; their words are runs of anything else but spaces and tabs.
PHRASE_ENDS = ~_bytes_but([*b".,;:!?", *range(0x0A, 0x0E)])
PHRASED = _bytes_but([0x20, 0x09]) & ~PHRASE_ENDS


@dataclass
class Words:
    """The words of a column: ``codes[starts[i]:starts[i + 1]]`` are those of row i.

    ``follows`` tells of every word whether it stands in the same piece of text as the one before it.
    """

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.BinaryArray
    follows: np.ndarray


def chunks(batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows in batches that hold about ``limit`` bytes of ``column`` each; rows stay whole."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        ends = _offsets(batch.column(column)).astype(np.int64)
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(ends, ends[at] + limit - size, side="right")) - 1)
            held.append(batch.slice(at, end - at))
            size += ends[end] - ends[at]
            if size >= limit or end < batch.num_rows:
                yield pa.concat_batches(held)
                held, size = [], 0
            at = end
    if held:
        yield pa.concat_batches(held)


def _offsets(column: pa.Array) -> np.ndarray:
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    return np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1]


def words_of(column: pa.Array, kind: np.ndarray, breaks: np.ndarray | None = None) -> Words:
    """All words of a text column, A-Z lower-cased; ``kind`` is ALPHANUMERIC, SPACED or PHRASED.

    A null or empty text has none.  ``breaks`` marks the bytes that end a piece of text.
    """
    rows = _offsets(column).astype(np.int64)
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[rows[0]:rows[-1]] if data is not None and len(rows) else np.zeros(0, np.uint8)
    rows = rows - rows[0]
    lower = LOWER[raw]
    inside = kind[lower]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cut = rows[(rows > 0) & (rows < len(raw))]
    first[cut] = inside[cut]
    last[cut - 1] = inside[cut - 1]
    begin = np.flatnonzero(first)
    lengths = np.flatnonzero(last) - begin + 1
    offsets = np.zeros(len(begin) + 1, np.int32)
    np.cumsum(lengths, out=offsets[1:])
    array = pa.Array.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(lower[inside])])
    coded = array.dictionary_encode()
    starts = np.searchsorted(begin, rows)
    follows = np.ones(len(begin), dtype=bool)
    if breaks is not None:
        passed = np.searchsorted(np.flatnonzero(breaks[lower]), begin)
        follows[1:] = passed[1:] == passed[:-1]
    follows[starts[:-1][starts[:-1] < len(begin)]] = False
    return Words(np.asarray(coded.indices), starts, coded.dictionary, follows)
