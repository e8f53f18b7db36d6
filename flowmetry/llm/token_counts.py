"""Token counts of byte-pair vocabularies by a compiled finite-state transducer.

The last token of a text's tokenisation is fixed by the tokenisations of its prefixes: exactly one vocabulary
entry that ends the text goes together with the token before it. What can still change that choice is the short
tail of the text that may begin a longer token, so reading a text character by character needs finitely many
states. Each transition carries the change in the number of tokens; the sum along a text's path is its count.
States are built when a text first needs them and shared from then on.

A word after a space always begins in the start state, because no entry joins a letter to a following space.
The state map of such a chunk is therefore constant: whatever state the text before it ends in, the chunk adds the
same number. Composing the maps of a text's chunks is a sum, in any order, and a chunk seen before costs one lookup.
"""

from __future__ import annotations

import gc
import os
import re

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.llm.texts import per_text
from flowmetry.sources.tables import read_table

SPACE = "▁"
#: Beyond these numbers nothing more is remembered, and rare contexts are worked out anew; this bounds a task's memory.
MAX_STATES = 150_000
MAX_PAIRS = 300_000
MAX_CHUNKS = 300_000


class _State(dict):
    """Transitions by character: (change in tokens, next state). ``tail`` may begin a longer token; ``ends`` has, for
    each place in the tail where such a token may begin, the token before it and the count there against the current one."""

    __slots__ = ("ends", "tail")

    def __init__(self, tail: str, ends: tuple) -> None:
        self.tail, self.ends = tail, ends


class TokenCounter:
    """Counts tokens as the vocabulary's own library does, without special tokens."""

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.beginnings = {piece[:n] for piece in scores for n in range(1, len(piece))}
        if {c for piece in scores for c in piece} - scores.keys():
            raise ValueError("every character of an entry must be an entry itself")
        #: Without an entry that joins a character to a following space, words can be counted one by one.
        self.by_word = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in scores)
        self.start = _State("", ((None, 0),))
        self.states = {("", self.start.ends): self.start}
        self.fits: dict[tuple, bool] = {}
        self.words: dict[str, int] = {}

    @classmethod
    def from_file(cls, path: str) -> TokenCounter:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = (model.is_control, model.is_unknown, model.is_byte, model.is_unused)
        return cls({model.id_to_piece(i): model.get_score(i) for i in range(model.get_piece_size())
                    if not any(of_kind(i) for of_kind in special)})

    def _merged(self, text: str) -> list[str]:
        """The tokens of a short text by merging its best neighbours again and again."""
        score, never = self.scores.get, -float("inf")
        parts = list(text)
        pairs = [score(a + b, never) for a, b in zip(parts, parts[1:], strict=False)]
        while pairs and (best := max(pairs)) > never:
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = score(parts[i] + parts[i + 1], never)
            if i:
                pairs[i - 1] = score(parts[i - 1] + parts[i], never)
        return parts

    def _fit(self, before: str | None, token: str) -> bool:
        """Whether the two tokens stay apart when their joined text is tokenised."""
        key = before, token
        fits = self.fits.get(key)
        if fits is None:
            fits = self._merged((before or "") + token) == ([before, token] if before else [token])
            if len(self.fits) < MAX_PAIRS:
                self.fits[key] = fits
        return fits

    def _extend(self, state: _State, char: str) -> tuple[int, _State]:
        if char not in self.scores:  # spelled out in bytes, and never part of a longer token
            return len(char.encode()), self.start
        text, ends = state.tail + char, state.ends
        for i, end in enumerate(ends):
            if end and text[i:] in self.scores and self._fit(end[0], text[i:]):
                break
        change = end[1] + 1
        kept = [end and text[j:] in self.beginnings and (end[0], end[1] - change) for j, end in enumerate(ends)]
        first = next((j for j, end in enumerate(kept) if end), len(text))
        key = text[first:], (*kept[first:], (text[i:], 0))
        following = self.states.get(key)
        if following is None:
            following = _State(*key)
            if len(self.states) >= MAX_STATES:
                return change, following
            self.states[key] = following
        state[char] = change, following
        return state[char]

    def _chunk(self, chunk: str) -> int:
        total, state = 0, self.start
        for char in chunk:
            change, state = state.get(char) or self._extend(state, char)
            total += change
        return total

    def count(self, text: str) -> int:
        if not text:
            return 0
        text = text.replace(SPACE, " ")
        if not self.by_word:
            return self._chunk(SPACE + text.replace(" ", SPACE))
        if text[0] == " " or text[-1] == " " or "  " in text:
            chunks = [x[1:] for x in re.findall(" +[^ ]*", " " + text)]
        else:
            chunks = text.split(" ")
        words, total = self.words, 0
        for word in chunks:
            n = words.get(word)
            if n is None:
                n = self._chunk(SPACE + word.replace(" ", SPACE))
                if len(words) < MAX_CHUNKS and len(word) <= 64:
                    words[word] = n
            total += n
        return total


_COUNTERS: dict[int, TokenCounter] = {}


def _counter(scores: dict[str, float]) -> TokenCounter:
    """One counter for each vocabulary and Python process, so that later tasks find the states of earlier ones."""
    key = hash(frozenset(scores.items()))
    if key not in _COUNTERS:
        _COUNTERS.clear()
        gc.set_threshold(200_000, 50, 1000)  # the states live long: looking for garbage among them takes half the time
        _COUNTERS[key] = TokenCounter(scores)
    return _COUNTERS[key]


def default_model(name: str = "piece_bpe_32k.model") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, model: str | None = None, text: str = "text", into: str = "token_count") -> DataFrame:
    """``docs`` with a struct column ``into`` of ``n_bytes`` (UTF-8) and ``n_tokens``.

    The vocabulary is read once where the job is planned and travels with the tasks; its size does not depend on the
    data. Null and empty texts have no tokens. Rows are kept as they are, repeated ones too. No shuffle.
    """
    scores = TokenCounter.from_file(model or default_model()).scores

    def build():
        counter = _counter(scores)
        return lambda raw: (len(raw), counter.count(raw.decode(errors="replace")))

    measure = per_text(build, {"n_bytes": pa.int64(), "n_tokens": pa.int64()}, "n_bytes bigint, n_tokens bigint")
    return docs.withColumn(into, measure(text))


def document_token_counts(spark: SparkSession, tables_dir: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of ``limit`` tokens."""
    counted = count_tokens(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return counted.select("doc_id", "token_count.*", (F.col("token_count.n_tokens") > limit).alias("over_limit"))
