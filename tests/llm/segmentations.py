"""A synthetic unigram vocabulary and brute-force enumeration of segmentations."""

import random
from collections.abc import Iterator

import numpy as np

from pitchflow.llm.vocabulary import Vocabulary

_PIECES = (" ", " a", " ab", "a", "b", "é", "ab", "ba", "bab", "aa", "éa", "abab")

TOY_VOCABULARY = Vocabulary(
    _PIECES, np.arange(1, 13), -np.random.default_rng(0).uniform(1, 6, 12)
)


def make_toy_words() -> list[str]:
    """Generate words that have many segmentations under the toy vocabulary."""
    rng = random.Random(0)
    return ["".join(rng.choices("aabbé", k=rng.randint(1, 10))) for _ in range(150)]


def enumerate_segmentations(text: str, vocabulary: Vocabulary) -> Iterator[list[int]]:
    """Yield every segmentation of a text as a list of vocabulary indices."""
    if not text:
        yield []
    for index, piece in enumerate(vocabulary.pieces):
        if text.startswith(piece):
            yield from (
                [index, *rest]
                for rest in enumerate_segmentations(text[len(piece) :], vocabulary)
            )
