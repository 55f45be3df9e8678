"""Locality-sensitive hashing (LSH) and exact computation of edit distance on integer sequences.

The CGK embedding (Chakraborty, Goldenberg and Koucký, 2016) is a random walk over a sequence. Each
step emits the current symbol, and a random bit derived from the step and the symbol decides whether
to advance. Walks over similar sequences resynchronise soon after each edit, so a small edit
distance becomes a small Hamming distance, which can be hashed by sampling a few coordinates.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TABLES_PER_WALK = 4
SAMPLES_PER_TABLE = 4

_TRIALS = 2000
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class RandomWalks(NamedTuple):
    """Random walk parameters, one walk per row, and the coordinates sampled by each hash table."""

    coins: np.ndarray
    samples: np.ndarray
    salts: np.ndarray

    @classmethod
    def draw(
        cls, num_walks: int, seq_len: int, rng: np.random.Generator
    ) -> RandomWalks:
        """Generate walks with the expected number of steps to traverse ``seq_len`` symbols."""
        num_steps = 2 * seq_len
        return cls(
            rng.integers(0, 1 << 32, (num_walks, 2, num_steps), np.uint32)
            | np.uint32(1),
            rng.integers(0, num_steps, (num_walks, TABLES_PER_WALK, SAMPLES_PER_TABLE)),
            rng.integers(0, 1 << 64, (num_walks, TABLES_PER_WALK), np.uint64),
        )

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return the symbol emitted per step, walk and sequence, or 0 past a sequence's end."""
        num_sequences, seq_len = sequences.shape
        symbols = np.pad(sequences, ((0, 0), (0, seq_len))).ravel()
        positions = np.tile(
            np.arange(num_sequences) * 2 * seq_len, (len(self.coins), 1)
        )
        embeddings = np.empty((2 * seq_len, *positions.shape), np.uint32)
        for emitted, (factor, offset) in zip(embeddings, self.coins.T[..., None]):
            symbols.take(positions, out=emitted, mode="clip")
            positions += (emitted * factor + offset) >> 31
        return embeddings

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return each sequence's LSH bucket key, with one row per hash table."""
        embeddings = self.embed(sequences)
        walk_indices = np.arange(len(self.coins))
        keys = self.salts.T[..., None]
        for steps in self.samples.T:
            keys = (keys + embeddings[steps, walk_indices]) * _HASH_FACTOR
        return keys.reshape(-1, len(sequences))


def calibrate_walks(
    seq_len: int, num_edits: int, recall: float, seed: int
) -> RandomWalks:
    """Generate enough walks to reach the target ``recall`` for sequences ``num_edits`` apart.

    The known bounds on the embedding's distortion are far too loose to be useful, so the bucket
    collision probability is estimated on random sequences with that many random edits.
    """
    rng = np.random.default_rng([seed, seq_len])
    originals = rng.integers(1, 1 << 32, (_TRIALS, seq_len), np.uint32)
    edited = _apply_random_edits(originals, num_edits, rng)
    walks = []
    while not walks or len(originals) > (1 - recall) * _TRIALS:
        walks.append(walk := RandomWalks.draw(1, seq_len, rng))
        missed = (walk.keys(originals) != walk.keys(edited)).all(axis=0)
        originals = originals[missed]
        edited = edited[missed]
    return RandomWalks(*map(np.concatenate, zip(*walks)))


def infix_distances(patterns: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Return each row's minimum edit distance between the pattern and any substring of the text."""
    offsets = np.arange(texts.shape[1] + 1, dtype=np.int32)
    costs = np.zeros((len(texts), len(offsets)), np.int32)
    for symbols in patterns.T:
        substitution_costs = costs[:, :-1] + (texts != symbols[:, None])
        costs += 1
        np.minimum(costs[:, 1:], substitution_costs, out=costs[:, 1:])
        costs = np.minimum.accumulate(costs - offsets, axis=1) + offsets
    return costs.min(axis=1)


def _apply_random_edits(
    sequences: np.ndarray, num_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Randomly insert, substitute or delete symbols. Rows keep their length, like text windows."""
    num_sequences, seq_len = sequences.shape
    positions = np.arange(seq_len)
    for _ in range(num_edits):
        edit_pos = rng.integers(0, seq_len, (num_sequences, 1))
        shift = rng.integers(-1, 2, (num_sequences, 1))
        source_indices = np.where(positions >= edit_pos, positions + shift, positions)
        source_indices = np.where(
            (positions == edit_pos) & (shift <= 0), seq_len, source_indices
        )
        new_symbols = rng.integers(1, 1 << 32, (num_sequences, 1), np.uint32)
        sequences = np.take_along_axis(
            np.hstack([sequences, new_symbols]), source_indices, axis=1
        )
    return sequences
