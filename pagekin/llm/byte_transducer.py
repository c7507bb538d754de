"""Count the words, capitals, code points and symbols of texts in one pass over their bytes.

A finite-state transducer reads UTF-8. One table maps a state and a byte to the next state, and
another to the events that the transition emits. Word start and end events delimit a span, which is
inserted into a hash table. A span is a duplicate only if its bytes equal those of a stored span.
"""

from string import ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagekin.llm.words import spans, utf8_bytes, window_hashes

# The bytes that separate words, and those that count as symbols.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#$%&*|"

# Inside a word, the state is _IN_WORD plus the number of continuation bytes still expected.
_BETWEEN_WORDS, _IN_WORD, _N_STATES = 0, 1, 5
_CODE_POINT = 1
_WORD_START = 2
_WORD_END = 4
_CAPITAL = 8
_SYMBOL = 16

_CHUNK_BYTES = 8
_SLOTS_PER_WORD = 2


class TextCounts(NamedTuple):
    """Per-text counts. Each field is an array with one element per text."""

    n_words: np.ndarray
    n_distinct_words: np.ndarray
    n_code_points: np.ndarray
    n_capitals: np.ndarray
    n_symbols: np.ndarray


def _transition(state: int, byte: int) -> tuple[int, int]:
    """Return the next state and emitted events. An invalid UTF-8 byte counts as one code point."""
    if byte in WHITE_SPACE:
        return _BETWEEN_WORDS, _CODE_POINT | _WORD_END * (state != _BETWEEN_WORDS)
    if 0x80 <= byte < 0xC0 and state > _IN_WORD:
        return state - 1, 0
    events = _CODE_POINT | _WORD_START * (state == _BETWEEN_WORDS)
    events |= _CAPITAL * (chr(byte) in ascii_uppercase) | _SYMBOL * (byte in SYMBOLS)
    n_continuation_bytes = sum(lead <= byte < 0xF8 for lead in (0xC0, 0xE0, 0xF0))
    return _IN_WORD + n_continuation_bytes, events


# Both tables are indexed by 256 * state + byte.
_NEXT_STATE, _EVENTS = np.array(
    [_transition(state, byte) for state in range(_N_STATES) for byte in range(256)],
    np.uint8,
).T.copy()


def compute_text_counts(texts: pa.StringArray) -> TextCounts:
    """Compute the counts for each text. ``texts`` must be non-empty and contain no nulls."""
    # Append a space to each text to end its last word and reset the transducer's state.
    data, text_offsets = utf8_bytes(pc.binary_join_element_wise(texts, "", " "))
    events = _run_transducer(data)

    def count_events(event: int) -> np.ndarray:
        return (
            np.add.reduceat(events & event, text_offsets[:-1], dtype=np.int64) // event
        )

    starts, ends = (
        np.flatnonzero((events & boundary) != 0)
        for boundary in (_WORD_START, _WORD_END)
    )
    n_words = np.diff(starts.searchsorted(text_offsets))
    text_indices = np.repeat(np.arange(len(texts)), n_words)
    distinct_words = _WordSpans(data, starts, ends - starts, text_indices).insert_all()
    n_distinct = np.bincount(text_indices[distinct_words], minlength=len(texts))
    return TextCounts(
        n_words,
        n_distinct,
        count_events(_CODE_POINT) - 1,
        count_events(_CAPITAL),
        count_events(_SYMBOL),
    )


def _run_transducer(data: np.ndarray) -> np.ndarray:
    """Return the events emitted for each byte.

    Only a continuation byte's next state depends on the previous state. All bytes are therefore
    processed at once from the initial state, and those whose actual state differs are reprocessed.
    This converges within the byte length of one character.
    """
    states = np.full(len(data) + 1, _BETWEEN_WORDS, np.uint16)
    states[1:] = _NEXT_STATE[data]
    pending = np.flatnonzero((data & 0xC0) == 0x80)
    while len(pending):
        next_states = _NEXT_STATE[states[pending] << 8 | data[pending]]
        has_changed = next_states != states[pending + 1]
        states[pending + 1] = next_states
        pending = pending[has_changed] + 1
    return _EVENTS[states[:-1] << 8 | data]


class _WordSpans:
    """The words of a batch of texts, each stored as 8-byte chunks with the last one zero-padded."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        owners: np.ndarray,
    ):
        self._lengths, self._owners = lengths, owners
        self._n_chunks = -(-lengths // _CHUNK_BYTES)
        self._firsts = np.cumsum(self._n_chunks) - self._n_chunks
        self._offsets = spans(np.zeros_like(starts), self._n_chunks) * _CHUNK_BYTES
        sliding_windows = np.ndarray(
            len(data), "<u8", np.pad(data, (0, _CHUNK_BYTES)), strides=1
        )
        self._chunks = sliding_windows[
            np.repeat(starts, self._n_chunks) + self._offsets
        ]
        padding_bits = (-lengths % _CHUNK_BYTES * 8).astype(np.uint64)
        self._chunks[self._firsts + self._n_chunks - 1] &= ~np.uint64(0) >> padding_bits

    def insert_all(self) -> np.ndarray:
        """Deduplicate by linear probing, returning one index per distinct word in each text."""
        table = np.full(_SLOTS_PER_WORD * len(self._owners) + 1, -1)
        pending = np.arange(len(self._owners))
        slots = (self._hashes() % np.uint64(len(table))).astype(np.int64)
        while len(pending):
            is_empty = table[slots] < 0
            table[slots[is_empty]] = pending[is_empty]
            stored_words = table[slots]
            not_inserted = np.flatnonzero(stored_words != pending)
            collisions = not_inserted[
                ~self._are_equal(pending[not_inserted], stored_words[not_inserted])
            ]
            pending = pending[collisions]
            slots = (slots[collisions] + 1) % len(table)
        return table[table >= 0]

    def _hashes(self) -> np.ndarray:
        positional_hashes = window_hashes(self._chunks, 1) * (self._offsets + 1).astype(
            np.uint64
        )
        seeds = (self._owners << 32 | self._lengths).astype(np.uint64)
        return window_hashes(
            np.add.reduceat(positional_hashes, self._firsts) + seeds, 1
        )

    def _are_equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of words belongs to the same text and has the same bytes."""
        is_equal = self._owners[left] == self._owners[right]
        is_equal &= self._lengths[left] == self._lengths[right]
        candidates = np.flatnonzero(is_equal)
        n_chunks = self._n_chunks[left[candidates]]
        left_chunks, right_chunks = (
            self._chunks[spans(self._firsts[side[candidates]], n_chunks)]
            for side in (left, right)
        )
        is_equal[np.repeat(candidates, n_chunks)[left_chunks != right_chunks]] = False
        return is_equal
