"""Words of a text: runs of characters other than space, tab, line feed, vertical tab, form feed and return."""

from __future__ import annotations

import numpy as np
import xxhash

GAP = r"[\x20\x09-\x0D]+"


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` as UTF-8; ``bytes.split`` breaks at exactly the six characters above."""
    return text.encode("utf-8", "replace").split() if text else []


def hash_all(parts: list[bytes], seed: int = 42) -> np.ndarray:
    """Unsigned XXH64 of each part."""
    digest = xxhash.xxh64_digest
    return np.frombuffer(b"".join([digest(p, seed) for p in parts]), dtype=">u8").astype(np.uint64)


def mix(values: np.ndarray, salt: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values; ``salt`` picks one of many independent hashes."""
    with np.errstate(over="ignore"):
        x = values ^ np.uint64((salt * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def roll(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` consecutive words, from the words' hashes.

    A polynomial in a fixed odd base modulo 2**64, built by doubling: the hash
    of a run is the hash of its first part times a power of the base plus the
    hash of its rest. Empty when there are fewer words than ``width``.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    base = 0x9E3779B97F4A7C15 | 1
    with np.errstate(over="ignore"):
        power, size, done = mix(hashes), 1, 0
        out = np.zeros(n, dtype=np.uint64)
        while True:
            if width & size:
                out = out * np.uint64(pow(base, size, 2**64)) + power[done : done + n]
                done += size
            if done == width:
                return out
            power = power[:-size] * np.uint64(pow(base, size, 2**64)) + power[size:]
            size *= 2


def hash_runs(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of the words from each start up to its end, from the words' hashes; equal runs agree wherever they stand."""
    base = 0x9E3779B97F4A7C15 | 1
    with np.errstate(over="ignore"):
        up, down = (np.full(len(hashes) + 1, b, dtype=np.uint64) for b in (base, pow(base, -1, 2**64)))
        up[0] = down[0] = 1
        up, down = np.cumprod(up), np.cumprod(down)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes) * up[:-1])])
        return mix((sums[ends] - sums[starts]) * down[starts], 5)


def sql_words(text: str) -> str:
    """SQL for the array of words of a text expression; null has none."""
    return f"array_remove(split(coalesce({text}, ''), r'{GAP}'), '')"
