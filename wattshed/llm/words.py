"""Vectorized word tokenization and hashing for batches of texts."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import xxhash

from wattshed.llm.chunks import sizes_to_offsets, offsets_to_positions

# Lookup tables from byte value to character class. A word is a run of bytes with the same nonzero class.
NON_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
LETTERS = bytes(byte > 127 or bytes([byte]).isalpha() for byte in range(256))
LETTERS_AND_DIGITS = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as byte ranges into one buffer with newlines around each text.

    Text ``i`` starts at byte ``bounds[i]`` and contains words ``offsets[i]`` to ``offsets[i + 1]`` (exclusive).
    """

    data: bytes
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def values(self) -> pa.BinaryArray:
        byte_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.binary(), len(byte_offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def distinct(self) -> tuple[pa.BinaryArray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index into them."""
        encoded = self.values().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word.

        Hashing is vectorized over 8-byte blocks. The few words longer than ``LONG_WORD_BYTES`` are hashed individually.
        """
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * GOLDEN_GAMMA
        remaining = slice(None)
        for byte_offset in range(0, LONG_WORD_BYTES, 8):
            mask = LOW_BYTE_MASKS[np.minimum(lengths[remaining] - byte_offset, 8)]
            block = uint64_view[self.starts[remaining] + byte_offset] & mask
            hashes[remaining] = mix64(hashes[remaining] ^ block)
            remaining = np.flatnonzero(lengths > byte_offset + 8)
        for word_index in remaining:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def cut(self, max_bytes: int) -> "Words":
        """Return a copy with long words split into chunks of at most ``max_bytes`` bytes."""
        chunk_counts = -((self.starts - self.ends) // max_bytes)
        chunk_offsets = sizes_to_offsets(chunk_counts)
        starts = (
            np.repeat(self.starts, chunk_counts)
            + offsets_to_positions(chunk_offsets) * max_bytes
        )
        ends = np.minimum(starts + max_bytes, np.repeat(self.ends, chunk_counts))
        return replace(
            self, starts=starts, ends=ends, offsets=chunk_offsets[self.offsets]
        )


def split_words(texts: pa.Array, byte_classes: bytes = NON_SPACE) -> Words:
    encoded = texts.cast(pa.binary()).to_pylist()
    data = b"\n".join([b"", *encoded, b"\n" * 8])
    bounds = sizes_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1) + 1
    classes = np.frombuffer(data.translate(byte_classes), np.uint8)
    run_starts = np.flatnonzero(classes[1:] != classes[:-1]) + 1
    word_run_indices = np.flatnonzero(classes[run_starts])
    starts = run_starts[word_run_indices]
    return Words(
        data,
        bounds,
        starts,
        run_starts[word_run_indices + 1],
        np.searchsorted(starts, bounds),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of ``window_size`` hashes starting at each position, zero-padding past the end."""
    combined = hashes.copy()
    for shift in range(1, window_size):
        combined *= GOLDEN_GAMMA
        combined[:-shift] += hashes[shift:]
    return mix64(combined)
