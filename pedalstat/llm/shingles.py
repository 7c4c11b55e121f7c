"""Word shingles of a text as an array of hashes, in Spark functions only."""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column
from pyspark.sql import functions as F


def shingle_hashes(text: Column, width: int, shorter: Collection[int] = ()) -> Column:
    """The hash of every run of ``width`` words, in text order; repeats stay.

    Behind them are the distinct hashes of the runs of each length in
    ``shorter``, to find texts of under ``width`` words in this one. Words are
    cut at ASCII blanks and lower-cased. A null text, or one of fewer words,
    has an empty array.
    """

    def runs(w: Column, length: int) -> Column:
        return F.coalesce(F.when(F.size(w) >= length, F.transform(
            F.sequence(F.lit(0), F.size(w) - length),
            lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(length))))), _none())

    def every(w: Column) -> Column:
        return F.concat(runs(w, width), F.array_distinct(F.concat(*(runs(w, n) for n in shorter))))

    return _from_words(text, every if shorter else lambda w: runs(w, width))


def own_shingles(text: Column, width: int) -> Column:
    """The distinct shingles of ``width`` words; a text of fewer words is one shingle of its own length."""
    whole = _from_words(text, lambda w: F.coalesce(*(
        F.when(F.size(w) == n, F.array(F.xxhash64(*(F.get(w, F.lit(k)) for k in range(n))))) for n in range(1, width))))
    long = F.array_distinct(shingle_hashes(text, width))
    return F.when(F.size(long) > 0, long).otherwise(whole) if width > 1 else long


def short_lengths(text: Column, width: int) -> Column:
    """Over all rows, the word counts of texts that have a word but fewer than ``width``."""
    n = F.size(_words(text))
    return F.collect_set(F.when((n > 0) & (n < width), n))


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), lambda w: w != "")


def _none() -> Column:
    return F.array().cast("array<bigint>")


def _from_words(text: Column, make: Callable[[Column], Column]) -> Column:
    """What ``make`` returns for the hashed words, or an empty array for null."""
    # the hashed words are bound to a variable of their own, so that they are made once a text
    bound = F.transform(F.array(F.transform(_words(text), lambda w: F.xxhash64(w))), make)
    return F.coalesce(bound[0], _none())
