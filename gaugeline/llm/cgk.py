"""Locality-sensitive hashing (LSH) for edit distance, based on the CGK embedding.

The random walk of Chakraborty, Goldenberg and Koucký (2016) emits the symbol at its pointer,
then advances or stays according to a random bit that depends on the step and the symbol. Two walks
misaligned by an edit soon realign, which maps edit distance to Hamming distance. Sampling a few
positions of each embedding then gives LSH keys (Zhang and Zhang 2017), so sequences a few edits
apart are likely to share a key.
"""

from dataclasses import dataclass

import numpy as np

from gaugeline.llm.arrays import combine, mix64

_KEYS_PER_WALK = 8
_POSITIONS_PER_KEY = 3
_TRIALS = 2048


@dataclass(frozen=True)
class WalkHasher:
    """Computes LSH keys from CGK random walks.

    Attributes:
        coins: Random multipliers that decide when a pointer advances, indexed by step and walk.
        places: Sampled steps, indexed by position within the key, walk and key.
    """

    coins: np.ndarray
    places: np.ndarray

    @classmethod
    def draw(cls, width: int, n_walks: int, rng: np.random.Generator) -> "WalkHasher":
        """Sample random walks for sequences of ``width`` symbols, at two steps per symbol on average."""
        n_steps = 2 * width
        multipliers = (
            rng.integers(2**32, size=(n_steps, n_walks, 1), dtype=np.uint32) | 1
        )
        shuffled_steps = rng.random((n_steps, n_walks, _KEYS_PER_WALK)).argsort(axis=0)
        return cls(multipliers, shuffled_steps[:_POSITIONS_PER_KEY])

    @classmethod
    def for_recall(
        cls, width: int, n_edits: int, recall: float, seed: int
    ) -> "WalkHasher":
        """Build a hasher by adding walks until it reaches ``recall`` on randomly edited sequences."""
        rng = np.random.default_rng([seed, width])
        originals = rng.integers(1, 2**32, (_TRIALS, width + n_edits), np.uint32)
        edited = np.array(
            [_apply_random_edits(row, width, n_edits, rng) for row in originals],
            np.uint32,
        )
        originals, walks = originals[:, :width], []
        while len(edited) > (1 - recall) * _TRIALS:
            walks.append(walk := cls.draw(width, 1, rng))
            unmatched = ~(walk.keys(originals) == walk.keys(edited)).any(axis=0)
            originals, edited = originals[unmatched], edited[unmatched]
        return cls(
            np.concatenate([walk.coins for walk in walks], axis=1),
            np.concatenate([walk.places for walk in walks], axis=1),
        )

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Return the zero-padded CGK embeddings, indexed by step, walk and sequence."""
        n_sequences, width = sequences.shape
        # Pointers never advance on the padding symbol 0, so they cannot reach the next sequence.
        symbols = np.pad(sequences, ((0, 0), (0, 1))).ravel()
        pointers = np.tile(
            np.arange(n_sequences) * (width + 1), (self.coins.shape[1], 1)
        )
        embeddings = np.empty((len(self.coins), *pointers.shape), np.uint32)
        for step, multipliers in enumerate(self.coins):
            embeddings[step] = symbols.take(pointers)
            pointers += embeddings[step] * multipliers >> 31
        return embeddings

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return one key per hash table (rows) and sequence (columns). Tables do not share keys."""
        embeddings = self.embed(sequences)
        walk_indices = np.arange(embeddings.shape[1])[:, None]
        keys = np.arange(self.places[0].size, dtype=np.uint64).reshape(
            len(walk_indices), -1, 1
        )
        for steps in self.places:
            keys = combine(keys, embeddings[steps, walk_indices])
        return mix64(keys).reshape(-1, len(sequences))


def _apply_random_edits(
    sequence: np.ndarray, width: int, n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Randomly delete, substitute or insert within the first ``width`` symbols and return those."""
    symbols = sequence.tolist()
    for edit_type, position, new_symbol in rng.integers(
        [3, width, 2**32], size=(n_edits, 3)
    ).tolist():
        symbols[position : position + (edit_type < 2)] = [new_symbol] * (edit_type > 0)
    return symbols[:width]


def find_best_match(pattern: list[int], text: list[int]) -> tuple[int, int]:
    """Return the edit distance and end offset of the substring of ``text`` closest to ``pattern``.

    Ties go to the earliest end offset. Uses the exact bit-vector algorithm of Myers (1999), where
    ``vp``/``vn`` and ``hp``/``hn`` hold the positive/negative vertical and horizontal deltas and
    ``d0`` marks the zero diagonal deltas.
    """
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) - 1
    vp, vn, distance = full_mask, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        xv = symbol_masks.get(symbol, 0) | vn
        d0 = ((xv & vp) + vp) ^ vp | xv
        hp, hn = vn | ~(d0 | vp), vp & d0
        distance += bool(hp & high_bit) - bool(hn & high_bit)
        vn = hp << 1 & d0 & full_mask
        vp = (hn << 1 | ~(hp << 1 | d0)) & full_mask
        if distance < best[0]:
            best = distance, end
    return best
