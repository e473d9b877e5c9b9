"""Hashed word shingles and their SuperMinHash signatures, for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from marketlake.llm.texts import kept_in_stage

SLOTS = 128
_STEP = 40  # a slot's value is the step in which it was filled, then 40 random bits
_BASE = np.uint64(0x9E3779B97F4A7C15)
TEXT_BYTES_AT_ONCE = 1 << 19


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(
        np.concatenate([[np.uint64(1)], np.cumprod(np.full(n - 1, base, np.uint64))]) for base in (_BASE, inverse)
    )


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers; only tables for a usual run of texts are kept."""
    usual = 2 * TEXT_BYTES_AT_ONCE
    return kept_in_stage(("powers",), lambda: _powers(usual)) if n <= usual else _powers(n)


def text_slices(texts: list[str | None]) -> list[slice]:
    """Runs of texts of about half a megabyte, so that working arrays stay small."""
    edges, size = [0], 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size > TEXT_BYTES_AT_ONCE:
            edges.append(i + 1)
            size = 0
    if edges[-1] < len(texts):
        edges.append(len(texts))
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def shingle_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text: the text's number, and the hash, both sorted.

    Words are runs without ASCII white space, with A-Z in lower case. A text with fewer
    words than a shingle has its whole word sequence as its one shingle; a text without
    words has none.
    """
    plain = [b" ".join((text or "").encode("utf-8", "surrogatepass").lower().split()) for text in texts]
    sizes = np.array([len(p) + 1 for p in plain], dtype=np.int64)
    data = np.frombuffer(b"\n".join(plain) + b"\n", dtype=np.uint8)
    power, inverse = _power_tables(len(data) + 1)
    prefix = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_byte_codes()[data] * power[: len(data)], out=prefix[1:])
    gap = (data == 32) | (data == 10)
    inside = ~gap
    before = np.concatenate([[True], gap[:-1]])
    starts = np.flatnonzero(inside & before)
    ends = np.flatnonzero(gap & ~before)
    text_of = np.repeat(np.arange(len(texts)), sizes)[starts]
    counts = np.bincount(text_of, minlength=len(texts))
    last = np.cumsum(counts) - 1
    final = np.minimum(np.arange(len(starts)) + words - 1, last[text_of])
    first_word = np.arange(len(starts)) == (last - counts + 1)[text_of]
    keep = (final - np.arange(len(starts)) == words - 1) | (first_word & (counts[text_of] < words))
    starts, stops, text_of = starts[keep], ends[final[keep]], text_of[keep]
    hashes = mix((prefix[stops] - prefix[starts]) * inverse[starts])
    order = np.lexsort((hashes, text_of))
    text_of, hashes = text_of[order], hashes[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    return text_of[new], hashes[new]


def signatures(n: int, text_of: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """SuperMinHash signatures: ``n`` rows of SLOTS values.

    Each element visits the slots in a random order of its own, one slot a step, with a
    value that grows with the step. A text is done once every slot holds a value of an
    earlier step, so long texts take two or three steps.
    """
    slots = np.full((n, SLOTS), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = slots.reshape(-1)
    order = np.tile(np.arange(SLOTS, dtype=np.uint8), (len(hashes), 1))
    active = np.arange(len(hashes))
    for step in range(SLOTS):
        random = mix(hashes[active] + np.uint64((step + 1) * int(_BASE) % (1 << 64)))
        pick = step + (((random >> np.uint64(_STEP)) * np.uint64(SLOTS - step)) >> np.uint64(64 - _STEP)).astype(np.int64)
        chosen = order[active, pick]
        order[active, pick] = order[active, step]
        value = (np.uint64(step) << np.uint64(_STEP)) | (random & np.uint64((1 << _STEP) - 1))
        np.minimum.at(flat, text_of[active] * SLOTS + chosen, value)
        open_texts = slots.max(axis=1) >= np.uint64((step + 1) << _STEP)
        active = active[open_texts[text_of[active]]]
        if not len(active):
            break
    return slots
