"""Invented text for tests."""

from __future__ import annotations

import random


def prose(rng: random.Random, words: int, vocabulary: int = 500) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))
