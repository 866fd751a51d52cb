"""MinHash signatures, LSH banding, and sequential Bayesian pruning of candidate pairs.

A signature keeps one byte per minimum hash (Li and König, "b-Bit Minwise Hashing", 2010), so two
sets with Jaccard similarity s match on a byte with probability s + (1 - s) / 256. Pruning follows
Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search" (2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np

MAX_BAND_BYTES = 8
# Limited so that a bitmask with one bit per band fits in a signed 64-bit integer.
MAX_BANDS = 63
_BYTE_COLLISION_PROBABILITY = 1 / 256
# Odd multiplier that mixes all bits of a minimum hash into its top byte.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def _binomial_pmf(n: int, p: float) -> np.ndarray:
    """Return the probabilities of 0, 1, ..., n successes."""
    pmf = np.ones(1)
    for _ in range(n):
        pmf = np.convolve(pmf, [1 - p, p])
    return pmf


@dataclass(frozen=True)
class MinHashLsh:
    """MinHash LSH scheme for a given similarity threshold and false negative rate.

    `miss_probability` applies separately to two stages. For a pair exactly at the threshold, it
    bounds both the probability of sharing no band and the probability of being pruned by the
    sequential test. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(4, 5)
    miss_probability: float = 1e-6
    batch_bytes: int = 32
    seed: int = 0

    @property
    def agreement(self) -> float:
        """The probability that a pair at the threshold matches on a given signature byte."""
        return float(
            self.threshold + (1 - self.threshold) * _BYTE_COLLISION_PROBABILITY
        )

    @cached_property
    def bands(self) -> tuple[int, int]:
        """The band count and width: the widest bands, then the fewest, that meet `miss_probability`."""
        for width in range(MAX_BAND_BYTES, 0, -1):
            for n_bands in range(1, MAX_BANDS + 1):
                if (1 - self.agreement**width) ** n_bands <= self.miss_probability:
                    return n_bands, width
        raise ValueError(
            f"{MAX_BANDS} bands are too few for this threshold and miss probability"
        )

    @property
    def n_bytes(self) -> int:
        return math.prod(self.bands)

    def posterior(self, n_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) for each number of matching bytes from 0 to `n_compared`.

        Assumes a uniform prior on similarity. The posterior is then a beta distribution truncated
        at the random collision probability, and its tails are binomial sums.
        """
        tail_mass, total_mass = (
            _binomial_pmf(n_compared + 1, bound).cumsum()[:-1]
            for bound in (self.agreement, _BYTE_COLLISION_PROBABILITY)
        )
        return tail_mass / total_mass

    @cached_property
    def looks(self) -> list[tuple[slice, int]]:
        """The sequential test's stages, as (byte slice, minimum cumulative matches to pass).

        A pair is pruned once its posterior falls below a cutoff. The cutoff starts at
        `miss_probability` divided by the number of stages, and is halved until the overall false
        negative rate is within `miss_probability`.
        """
        starts = range(0, self.n_bytes, self.batch_bytes)
        batches = [
            slice(start, min(start + self.batch_bytes, self.n_bytes))
            for start in starts
        ]
        cutoff = self.miss_probability / len(batches)
        while True:
            stages = [
                (batch, int(np.sum(self.posterior(batch.stop) < cutoff)))
                for batch in batches
            ]
            if self._pruned_at_threshold(stages) <= self.miss_probability:
                return stages
            cutoff /= 2

    def _pruned_at_threshold(self, stages: list[tuple[slice, int]]) -> float:
        match_pmf, prune_probability = np.ones(1), 0.0
        for batch, min_matches in stages:
            match_pmf = np.convolve(
                match_pmf, _binomial_pmf(batch.stop - batch.start, self.agreement)
            )
            prune_probability += match_pmf[:min_matches].sum()
            match_pmf[:min_matches] = 0
        return prune_probability

    def signatures(self, offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Compute one signature row per set of 64-bit shingle hashes. Empty sets get all zeros.

        Each odd multiplier defines a permutation of the odd 32-bit integers.
        """
        values = (shingles.view(np.uint64) >> np.uint64(32)).astype(
            np.uint32
        ) | np.uint32(1)
        multipliers = (
            np.random.PCG64(self.seed).random_raw(self.n_bytes).astype(np.uint32) | 1
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.n_bytes, len(non_empty)), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        signatures = np.zeros((len(offsets) - 1, self.n_bytes), np.uint8)
        signatures[non_empty] = (min_hashes * _HASH_MULTIPLIER >> 24).T
        return signatures

    def band_values(self, signatures: np.ndarray) -> np.ndarray:
        """Pack each band of each signature into a 64-bit integer."""
        n_bands, width = self.bands
        padded = np.zeros((len(signatures), n_bands, MAX_BAND_BYTES), np.uint8)
        padded[:, :, :width] = signatures.reshape(-1, n_bands, width)
        return padded.view(np.uint64)[:, :, 0]

    def survivors(self, signatures: np.ndarray, pairs: np.ndarray) -> np.ndarray:
        """Return the `pairs` (a 2 x N array of signature indices) that pass every test stage."""
        n_matches = np.zeros(pairs.shape[1], np.int64)
        for batch, min_matches in self.looks:
            if not pairs.size:
                break
            left, right = signatures[pairs, batch]
            n_matches += np.count_nonzero(left == right, axis=1)
            passed = n_matches >= min_matches
            pairs = pairs[:, passed]
            n_matches = n_matches[passed]
        return pairs
