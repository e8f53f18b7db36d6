"""Secrets in texts: known forms, and values after credential words that are hard to guess.

How hard a value is to guess is the cost of its cheapest description: it is cut into common words, dates, repeated
characters, keyboard walks and brute-force spans so that the product of the guesses for all parts is smallest, found
as a shortest path over the value's prefixes. Placeholders and ordinary words are cheap, real passwords are not. Which
words are common is counted in the documents themselves; references to a value stored elsewhere, and addresses, are no
secrets however long.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from heapq import heappop, heappush
from itertools import accumulate
from math import log10

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowmetry.llm.texts import count_of_kind, joined_spans, per_text, written
from flowmetry.sources.tables import read_table

KINDS = ("assign", "access", "hex", "password")
ASSIGNED = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]{14,}")
HEX = re.compile(rb"[0-9a-f]{16,}")
#: Values that a credential word introduces. Anything without white space or quotes may be a password.
CREDENTIAL = re.compile(rb"""(?:pass(?:word|wd|phrase|code)?|pwd|secret|token|credentials?|(?:api|access|private|auth)[_-]?key)["']?\x20{0,8}(?::=?|=>?)\x20{0,8}["'`]?([^\s"'`<>,;]{6,})""", re.IGNORECASE)
_CONTEXT = (b"pass", b"pwd", b"secret", b"token", b"credential", b"key")
#: Other bytes than hex digits become spaces, so that a long run shows as one substring.
_HEX_RUNS = bytes(120 if chr(c) in "0123456789abcdef" else 32 for c in range(256))

#: Words that people and manuals put where a secret belongs, the most common first.
WORDS = """password secret token admin user test example changeme your key login pass welcome letmein dragon monkey qwerty master hello
freedom whatever shadow sunshine princess football baseball superman batman michael jordan summer winter spring autumn love money
none null true false required optional here insert replace value string default placeholder dummy sample demo guest root server
client access private public system service account office company computer internet google apple android windows linux database
mysql oracle postgres redis local host prod production staging development config setting environment variable hidden redacted
my the and for with this that not""".split()
RANKS = {word: rank for rank, word in enumerate(WORDS, 1)}
LONGEST_WORD = 20
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
_NEXT = {a + b for row in KEYBOARD_ROWS for line in (row, row[::-1]) for a, b in zip(line, line[1:], strict=False)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/._]?(?:0?[1-9]|1[0-2])(?:[-/._]?(?:0?[1-9]|[12]\d|3[01]))?)?|(?:0?[1-9]|[12]\d|3[01])[-/._]?(?:0?[1-9]|1[0-2])[-/._]?(?:19|20)?\d\d")
_LETTERS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\d_]+")
_LEET = str.maketrans("4@301!$5", "aaeoiiss")
#: Whole values that name a secret or its place instead of being one: variables, templates, notes in brackets, addresses.
REFERENCE = re.compile(r"""\$?\{.*\}?|\$\(.*\)?|\$[A-Za-z_]\w*|%\w+%|\[[A-Za-z_ -]*\]?|[a-z][a-z0-9+.-]*://[^@]*|(?:os\.|process\.|ENV\b|env\.).*""", re.DOTALL)
_ASCII_WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 else 32 for c in range(256))
#: log10 of the guesses for a word outside the list, and for any switch from one part to the next.
UNLISTED_WORD, PART = 5.5, 0.3


def guess_cost(value: str, enough: float = float("inf"), ranks: Mapping[str, int] = RANKS) -> float:
    """log10 of the guesses that the cheapest way to describe ``value`` takes; ``ranks`` has the common words.

    Prefixes are visited from the cheapest on, so the search of a long value ends once the cost is ``enough`` for sure.
    """
    low, plain = value.lower(), value.lower().translate(_LEET)
    best = [0.0] + [float("inf")] * len(value)
    dates = {m.start(): m.end() for m in _DATE.finditer(value)}
    letters = {m.start(): m.end() for m in _LETTERS.finditer(value)}
    queue = [(0.0, 0)]
    while queue:
        cost_so_far, i = heappop(queue)
        if i == len(value) or cost_so_far >= enough:
            return cost_so_far
        if cost_so_far > best[i]:
            continue

        def reach(end: int, cost: float, start: int = i) -> None:
            total = best[start] + cost + (PART if start else 0)
            if total < best[end]:
                best[end] = total
                heappush(queue, (total, end))

        char = value[i]
        reach(i + 1, log10(10 if char.isdigit() else 26 if char.islower() else 52 if char.isalpha() else 33))
        if i in dates:
            reach(dates[i], log10(365 * 120) if dates[i] - i > 4 else log10(120))
        if i in letters:
            reach(letters[i], UNLISTED_WORD)
        for end in range(i + 2, min(i + LONGEST_WORD, len(value)) + 1):
            for text, extra in ((low, 0.0), (plain, 1.0)):
                if rank := ranks.get(text[i:end]):
                    reach(end, log10(rank) + extra + 0.3 * (value[i:end] != low[i:end]))
        for joined in (lambda a, b: a == b, lambda a, b: a + b in _NEXT):
            end = i + 1
            while end < len(value) and joined(low[end - 1], low[end]):
                end += 1
            if end - i >= 3:
                reach(end, log10(40 * (end - i)))
    return best[-1]


def _in_characters(text: bytes, offsets: set[int]) -> dict[int, int]:
    """Byte offsets to character offsets."""
    places, at, n = {}, 0, 0
    for offset in sorted(offsets):
        n += len(text[at:offset].decode(errors="replace"))
        places[offset], at = n, offset
    return places


def common_words(spark: SparkSession, docs: DataFrame, text: str = "text", most: int = 20_000) -> dict[str, int]:
    """Ranks of words: those of ``WORDS`` first, then at most ``most`` others of 3 to 20 letters (a-z) that the texts have most often.

    Tasks count their own words first, so that frequent ones are not shuffled one by one. Only words as frequent as it
    takes to be among the first ``most`` reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[bytes] = Counter()
            for value in batch[0]:
                found.update((value.as_py() or b"").translate(_ASCII_WORDS).split())
            words = {word.decode(): n for word, n in found.items() if 3 <= len(word) <= LONGEST_WORD}
            yield pa.RecordBatch.from_arrays([pa.array(words.keys(), pa.string()), pa.array(words.values(), pa.int64())], names=["word", "n"])

    counted = docs.select(F.col(text).cast("binary")).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    counted = written(spark, counted.where("n > 2").withColumn("band", F.floor(F.log2("n") * 32)), "words")
    sizes = sorted(((r.band, r["count"]) for r in counted.groupBy("band").count().collect()), reverse=True)  # some 1,000 at most
    allowed = [band for (band, _), upto in zip(sizes, accumulate(n for _, n in sizes), strict=True) if upto <= most]
    listed = counted.where(F.col("band") >= min(allowed)).collect() if allowed else []
    listed.sort(key=lambda r: (-r.n, r.word))
    return RANKS | {r.word: rank for rank, r in enumerate((r for r in listed if r.word not in RANKS), len(RANKS) + 1)}


def find_secrets(text: bytes, least_cost: float = 8.0, ranks: Mapping[str, int] = RANKS) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets, in characters, by start and then kind."""
    found, low = [], text.lower()
    if any(word in low for word in _CONTEXT):
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
        assigned = {m.start(2): m.end() for m in ASSIGNED.finditer(text) if len(m[2]) >= 12}
        at = 0
        while m := CREDENTIAL.search(text, at):
            value = m[1].rstrip(b".)]}!?")
            at = assigned.get(m.start(1), m.end())  # behind an assigned value, the rest may hold further credentials
            plain = value.decode(errors="replace")
            if m.start(1) not in assigned and len(value) >= 6 and not REFERENCE.fullmatch(plain) and guess_cost(plain, least_cost, ranks) >= least_cost:
                found.append(("password", m.start(1), m.start(1) + len(value)))
    if b"AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    if b"x" * 16 in text.translate(_HEX_RUNS):
        found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if not text.isascii():
        places = _in_characters(text, {offset for _, *span in found for offset in span})
        found = [(kind, places[start], places[end]) for kind, start, end in found]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def scan(docs: DataFrame, text: str = "text", into: str = "secrets", ranks: Mapping[str, int] = RANKS) -> DataFrame:
    """``docs`` with an array column ``into`` of ``kind``, ``start`` and ``end`` (exclusive), in characters.

    ``ranks`` has the common words, by default a short list; ``common_words`` counts those of a corpus.

    Null and empty texts hold no secrets; whole texts are read; repeated rows each get their spans. No shuffle.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    find = per_text(lambda: lambda raw: (find_secrets(raw, ranks=ranks),), {"spans": pa.list_(span)}, "spans array<struct<kind: string, start: int, end: int>>")
    return docs.withColumn(into, find(text)["spans"])


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = scan(docs, ranks=common_words(spark, docs))
    spans = F.col("secrets")
    counts = [count_of_kind(spans, kind).alias(f"n_{kind}") for kind in KINDS]
    base = F.filter(spans, lambda s: s["kind"] != "password")
    return found.select("doc_id", *counts[:3], F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(spans).alias("spans"), counts[3])
