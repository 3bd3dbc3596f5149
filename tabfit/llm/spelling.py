"""Spelling variants: words of a corpus that differ by one letter, and the common form of each.

Comparing all words with all others is out of the question, so words meet over
letter pairs.  All pairs are ranked by how few words have them.  A word's
prefix is its three rarest pairs; of these, two that don't overlap are its
pivots.  One changed letter leaves a pivot of one word intact, and of two words
this holds for one whose pivot is in the other's prefix.  What lies on one side
of the intact pair is then equal too, and the other side becomes equal when the
changed letter is taken out.  So a word is filed under each pair of its prefix,
the pair's distance from the start or the end, and what is left of the word
without one letter on the other side; only words filed alike are compared.
"""

from __future__ import annotations

import re
from collections import Counter, deque
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabfit import session
from tabfit.llm.common import saved, text_of

#: What words are made of.  With A-Z read as a-z there are 95 such letters, so at most 9,025 pairs of them.
LETTERS = r"A-Za-zÀ-ÿ"
#: Pairs in a prefix: the two that one change can touch, and one more.
PREFIX = 3
#: Different words that a task counts before it passes the counts on.
HELD = 150_000
#: Words filed at a time.
FILED = 1_000

_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
_FILED = pa.schema([("key", pa.int64()), ("word", pa.string()), ("n", pa.int64()), ("pivot", pa.bool_())])


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], schema=_COUNTS)


def word_counts(docs: DataFrame, min_letters: int, text_col: str = "text") -> DataFrame:
    """(word, n): the words of ``min_letters`` or more in all texts, A-Z read as a-z, with their occurrences."""
    word = re.compile(f"[{LETTERS}]{{{min_letters},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for b in batches:
            for text in b.column(0):
                counts.update(word.findall(text.as_py().lower().decode()))  # lower() of bytes changes A-Z only
                if len(counts) > HELD:
                    yield _counted(counts)
                    counts = Counter()
        yield _counted(counts)

    texts = docs.select(text_of(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pivots(places: list[int], weight: dict[int, int]) -> tuple[int, int]:
    """Of the letter pairs at ``places`` (ascending) the two that don't overlap and weigh least together.

    Goes through the places once, with the lightest pair that ends before each.
    """
    best, before, near = (float("inf"), 0, 0), (float("inf"), 0), deque()
    for at in places:
        while near and near[0] <= at - 2:
            before = min(before, (weight[near[0]], near.popleft()))
        best = min(best, (before[0] + weight[at], before[1], at))
        near.append(at)
    return best[1:]


def filings(word: str, rank: dict[str, int]) -> dict[int, bool]:
    """The keys under which a word is filed, and whether a pivot is among the pairs that gave the key."""
    weight = {i: rank[word[i:i + 2]] for i in range(len(word) - 1)}
    last = sorted(weight.values())[PREFIX - 1]
    prefix = [i for i, w in weight.items() if w <= last]  # of equal pairs, all
    chosen = pivots(prefix, weight)
    without = [word[:i] + word[i + 1:] for i in range(len(word))]
    keys: dict[int, bool] = {}
    for at in prefix:
        for side, rest in ((f"{at}<", without[at + 2:]), (f"{len(word) - at}>", without[:at])):
            for left in {word, *rest}:
                key = xxhash.xxh64_intdigest(side + left) - (1 << 63)
                keys[key] = keys.get(key, False) or at in chosen
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """Links (a, a_n, b, b_n), a before b, between all ``words`` (word, n) that differ by one letter: one more, one less or another.

    Words are distinct and have at least four letters.  The words filed under
    a key all give the same string when they lose at most one letter, so there
    are fewer than 100 of them per place in the word.
    """
    session.ship_package(words.sparkSession)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for b in batches:
            for word in b["word"].to_pylist():
                counts.update({word[i:i + 2] for i in range(len(word) - 1)})
        yield _counted(counts)

    common = words.select("word").mapInArrow(pairs, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    rank = {r["word"]: place for place, r in enumerate(sorted(common, key=lambda r: (r["n"], r["word"])))}

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in (b.slice(i, FILED) for b in batches for i in range(0, b.num_rows, FILED)):
            rows = [(key, word, n, pivot) for word, n in zip(b["word"].to_pylist(), b["n"].to_pylist()) for key, pivot in filings(word, rank).items()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FILED)], schema=_FILED)

    filed = words.select("word", "n").mapInArrow(file, "key long, word string, n long, pivot boolean")
    alike = filed.groupBy("key").agg(F.collect_list(F.struct("word", "n", "pivot")).alias("other")).where(F.size("other") > 1)
    met = alike.select(F.explode("other").alias("a"), "other").select("a", F.explode("other").alias("b")).where(
        (F.col("a.word") < F.col("b.word")) & (F.col("a.pivot") | F.col("b.pivot")) & (F.levenshtein("a.word", "b.word", 1) == 1))
    return met.select(F.col("a.word").alias("a"), F.col("a.n").alias("a_n"), F.col("b.word").alias("b"), F.col("b.n").alias("b_n")).distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for each word that has a form: where following forms ends.  Every round doubles the steps taken."""
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = saved(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = step.select("word", "root")
        if step.where("moved").isEmpty():
            return roots


def variants(docs: DataFrame, min_letters: int = 5, min_count: int = 3, times: float = 2, text_col: str = "text") -> DataFrame:
    """The words of ``docs`` with their near words and common forms.

    Words are runs of Latin letters, A-Z read as a-z, with at least
    ``min_letters`` letters (four or more) and ``min_count`` occurrences.  Two
    are near if one letter more, less or changed turns one into the other.  The
    form of a word is its most frequent near word, the first in code-point
    order among equals, if that is ``times`` as frequent or more.

    Returns word, form (or null), root (the last form reached from the word,
    itself without one), n, n_near and form_n.  Null and empty texts have no
    words; repeated rows count each time; no words, no rows.  Other columns
    are not read.
    """
    if min_letters < 4 or times <= 1:
        raise ValueError("words need at least four letters, and a form has to be more frequent than the word")
    words = saved(word_counts(docs, min_letters, text_col).where(F.col("n") >= min_count), "words")
    links = near_words(words)
    both = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("word"), F.col("a_n").alias("n"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
        F.struct(F.col("b").alias("word"), F.col("b_n").alias("n"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))).alias("link")).select("link.*")
    best = both.groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("top"))
    fits = -F.col("top.rank") >= times * F.col("n")
    near = saved(best.select("word", "n_near", F.when(fits, F.col("top.near")).alias("form"), F.when(fits, -F.col("top.rank")).alias("form_n")), "near-words")
    roots = _last_forms(near.where("form is not null"))
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
