"""Structure statistics of whole texts, counted over the bytes of an Arrow batch at once."""

from __future__ import annotations

import numpy as np

from solvent.llm import text_arrays as ta


def _table(characters: str) -> np.ndarray:
    chosen = np.zeros(256, bool)
    chosen[[ord(c) for c in characters]] = True
    return chosen


_SYMBOLS = _table("#*$%&|<>")
_DIGITS = _table("0123456789")
_STOPS = _table(".?")
_SHOUTS = _table("!")
_UPPER = _table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_LETTERS = _UPPER | _table("abcdefghijklmnopqrstuvwxyz")
_LETTERS[0x80:] = True
_FIRST_BYTES = np.ones(256, bool)  # of a character; the others continue one
_FIRST_BYTES[0x80:0xC0] = False


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items equal an earlier one of their row, and which have an equal in it at all."""
    keys = ta.mix(hashes + rows.astype(np.uint64) * np.uint64(ta._BASE))
    order = np.argsort(keys, kind="stable")
    same = np.concatenate(([False], keys[order[1:]] == keys[order[:-1]])) if len(keys) else np.zeros(0, bool)
    again, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order] = same
    shared[order] = same | np.append(same[1:], False)[: len(same)]
    return again, shared


def structure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """Counts per row of one chunk of texts (see text_arrays.chunks).

    n_words, word_chars (characters inside words), n_symbols, n_lines and n_dup_lines (lines that hold a
    word, and those of them that equal an earlier one), n_repeat_words (words inside a run of three that
    occurs twice or more in the text), n_new_words (distinct words), and characters by kind;
    n_others are characters inside words that are no letters.
    """
    word = ~ta.IS_SPACE[data]
    starts, ends, counts = ta.spans(word, offsets)
    hashes = ta.hash_spans(data, starts, ends)
    owner = np.repeat(np.arange(len(counts)), counts)

    at = np.flatnonzero(ta.starts_of_windows(counts, 3))
    _, shared = _repeats(owner[at], ta.windows(hashes, 3)[at] if len(at) else np.zeros(0, np.uint64))
    inside = np.zeros(len(hashes) + 2, bool)
    for i in range(3):
        inside[at[shared] + i] = True
    rows_at = np.concatenate(([0], np.cumsum(counts)))

    line_start, line_end, lines = ta.spans(data != 0x0A, offsets)
    seen = np.concatenate(([0], np.cumsum(word)))
    full = seen[line_end] > seen[line_start]
    line_owner = np.repeat(np.arange(len(lines)), lines)[full]
    again, _ = _repeats(line_owner, ta.hash_spans(data, line_start[full], line_end[full]))
    old, _ = _repeats(owner, hashes)
    return {
        "n_words": counts,
        "word_chars": _per_row(word & _FIRST_BYTES[data], offsets),
        "n_symbols": _per_row(_SYMBOLS[data], offsets),
        "n_lines": np.bincount(line_owner, minlength=len(counts)),
        "n_dup_lines": np.bincount(line_owner[again], minlength=len(counts)),
        "n_repeat_words": _per_row(inside[: len(hashes)], rows_at),
        "n_new_words": _per_row(~old, rows_at),
        "n_letters": _per_row(_LETTERS[data] & _FIRST_BYTES[data], offsets),
        "n_others": _per_row(word & _FIRST_BYTES[data] & ~_LETTERS[data], offsets),
        "n_upper": _per_row(_UPPER[data], offsets),
        "n_digits": _per_row(_DIGITS[data], offsets),
        "n_stops": _per_row(_STOPS[data], offsets),
        "n_shouts": _per_row(_SHOUTS[data], offsets),
    }
