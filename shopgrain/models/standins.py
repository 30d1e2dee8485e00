"""Deterministic stand-in encoder, generator and tokenizer (no model files needed)."""

from __future__ import annotations

import re

import numpy as np
import xxhash

_WORD = re.compile(r"\w+|[^\w\s]", re.UNICODE)


class HashingEncoder:
    """Hashed bag-of-words sentence encoder: lower-cased tokens signed-hashed into ``dim`` slots.

    Equal texts give equal unit vectors; an empty text gives the zero vector.
    """

    def __init__(self, dim: int = 384, seed: int = 42):
        self.dim, self.seed = dim, seed

    def encode(self, texts) -> np.ndarray:
        out = np.zeros((len(texts), self.dim), dtype=np.float32)
        for i, t in enumerate(texts):
            for tok in _WORD.findall((t or "").lower()):
                h = xxhash.xxh64_intdigest(tok, seed=self.seed)
                out[i, h % self.dim] += 1.0 if (h >> 63) & 1 else -1.0
        norms = np.linalg.norm(out, axis=1, keepdims=True)
        np.divide(out, norms, out=out, where=norms > 0)
        return out


def hashing_encoder(dim: int = 384):
    """Factory returning a :class:`HashingEncoder` (called once per task)."""
    return lambda: HashingEncoder(dim)


class EchoGenerator:
    """Answers with the last line of the prompt's user part, prefixed; never fails."""

    def __call__(self, prompt: str, **params) -> str:
        body = prompt.split("<|user|>")[-1].split("<|assistant|>")[0]
        body = body.split("### Instruction:")[-1].split("### Response:")[0]
        first = body.strip().split("\n")[0]
        return f"Answer: {first}"


def echo_generator():
    return lambda: EchoGenerator()


class WordTokenizer:
    """Splits into words and punctuation and maps each piece to a stable id in [3, vocab)."""

    def __init__(self, vocab: int = 32000):
        self.vocab = vocab

    def encode(self, text: str) -> list[int]:
        return [3 + xxhash.xxh32_intdigest(tok) % (self.vocab - 3) for tok in _WORD.findall(text or "")]


def word_tokenizer(vocab: int = 32000):
    return lambda: WordTokenizer(vocab)


class SpaceTokenizer:
    """Tokens are the runs of characters other than space, tab, CR and LF, numbered by hash."""

    def encode(self, text: str) -> list[int]:
        return [xxhash.xxh32_intdigest(t) >> 1 for t in re.findall("[^ \t\r\n]+", text)]


def space_tokenizer():
    return SpaceTokenizer
