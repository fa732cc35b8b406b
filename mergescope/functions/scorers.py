"""Three-class text scorers (negative, neutral, positive logits) for comment polarity.

A scorer is a small picklable object. It may offer ``logits_columns`` (JVM-side
expressions, used when present) and must offer ``score_batch`` (a Python callable
on a list of texts returning an (n, 3) array), which runs on executors inside
Arrow batches.

* ``LengthScorer`` is a deterministic stand-in whose logits depend only on the text
  length in code points: ((L mod 7) / 3, 1, (L mod 5) / 2). It is not a sentiment
  model; it lets the scoring dataflow (deduplication, batching, softmax, joining
  scores back, averaging) be checked exactly in Spark and in SQL.
* ``TokenWeightScorer`` is a small pretrained model whose weights come from a table.
* ``OnnxScorer`` runs a user-supplied exported sentiment classifier with its
  tokenizer file, truncating at ``max_length`` tokens and padding per batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LengthScorer:
    """Stand-in logits from the text length L: ((L mod 7)/3, 1, (L mod 5)/2)."""

    batch_size: int = 64
    name: str = "length_stand_in"

    def logits_columns(self, text: Column) -> tuple[Column, Column, Column]:
        n = F.length(text)
        return ((n % 7) / F.lit(3.0), F.lit(1.0), (n % 5) / F.lit(2.0))

    def score_batch(self, texts: list[str]) -> np.ndarray:
        lengths = np.fromiter((len(t) for t in texts), dtype=np.int64, count=len(texts))
        out = np.empty((len(texts), 3), dtype=np.float64)
        out[:, 0] = (lengths % 7) / 3.0
        out[:, 1] = 1.0
        out[:, 2] = (lengths % 5) / 2.0
        return out


# More tokens than this are no small vocabulary, which every task can hold.
MAX_TOKENS = 1_000_000


@dataclass(frozen=True)
class TokenWeightScorer:
    """A pretrained classifier that adds up the weights of a text's tokens.

    ``weights`` maps each token to its weight for negative, neutral and positive. A text is
    read from left to right; the longest token that starts at a place is taken, and a
    character without one is passed over. Only the first ``max_length`` tokens count, and a
    text without any has logits of 0.
    """

    weights: dict[str, tuple[float, float, float]]
    max_length: int = 128
    batch_size: int = 64
    name: str = "token_weights"

    @classmethod
    def from_table(cls, table: DataFrame, **settings) -> TokenWeightScorer:
        """From rows (token, negative, neutral, positive) with weights in thousandths."""
        rows = table.select("token", "negative", "neutral", "positive").limit(MAX_TOKENS + 1).collect()
        if len(rows) > MAX_TOKENS:
            raise ValueError(f"more than {MAX_TOKENS} tokens")
        return cls({r[0]: (r[1] / 1000, r[2] / 1000, r[3] / 1000) for r in rows if r[0]}, **settings)

    @cached_property
    def _lengths(self) -> dict[str, list[int]]:
        """For each first character, how long its tokens are, longest first."""
        found: dict[str, set[int]] = {}
        for token in self.weights:
            found.setdefault(token[0], set()).add(len(token))
        return {first: sorted(lengths, reverse=True) for first, lengths in found.items()}

    def tokens(self, text: str) -> list[str]:
        found, at = [], 0
        while at < len(text) and len(found) < self.max_length:
            token = next((text[at:at + n] for n in self._lengths.get(text[at], ()) if text[at:at + n] in self.weights), None)
            if token is not None:
                found.append(token)
            at += len(token or " ")
        return found

    def score_batch(self, texts: list[str]) -> np.ndarray:
        return np.array([np.sum([self.weights[t] for t in self.tokens(text)] or [(0.0, 0.0, 0.0)], axis=0) for text in texts]).reshape(-1, 3)


_SESSIONS: dict[tuple[str, str], tuple[object, object]] = {}


@dataclass(frozen=True)
class OnnxScorer:
    """A pretrained three-class classifier exported to ONNX, with a tokenizer file.

    Both files must be readable from every executor. The session is loaded once per
    Python worker and reused across batches.
    """

    model_path: str
    tokenizer_path: str
    max_length: int = 128
    batch_size: int = 64
    name: str = field(default="onnx")

    def _load(self):
        key = (self.model_path, self.tokenizer_path)
        if key not in _SESSIONS:
            import onnxruntime
            from tokenizers import Tokenizer

            tok = Tokenizer.from_file(self.tokenizer_path)
            tok.enable_truncation(max_length=self.max_length)
            tok.enable_padding()
            sess = onnxruntime.InferenceSession(self.model_path, providers=["CPUExecutionProvider"])
            _SESSIONS[key] = (tok, sess)
        return _SESSIONS[key]

    def score_batch(self, texts: list[str]) -> np.ndarray:
        tok, sess = self._load()
        enc = tok.encode_batch(list(texts))
        ids = np.asarray([e.ids for e in enc], dtype=np.int64)
        mask = np.asarray([e.attention_mask for e in enc], dtype=np.int64)
        feeds = {}
        for inp in sess.get_inputs():
            if inp.name == "input_ids":
                feeds[inp.name] = ids
            elif inp.name == "attention_mask":
                feeds[inp.name] = mask
            elif inp.name == "token_type_ids":
                feeds[inp.name] = np.zeros_like(ids)
        logits = sess.run(None, feeds)[0]
        return np.asarray(logits, dtype=np.float64)[:, :3]


def polarity_of_logits(logits: np.ndarray) -> np.ndarray:
    """softmax(logits)[:, 2] - softmax(logits)[:, 0], computed stably."""
    z = logits - logits.max(axis=1, keepdims=True)
    e = np.exp(z)
    return (e[:, 2] - e[:, 0]) / e.sum(axis=1)
