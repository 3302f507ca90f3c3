"""Find stretches of words that repeat themselves, and collapse them.

A run is a stretch with a period: words that many places apart are equal.  The
run's start and the place one period later form a maximal pair: they share all
the following words of the run, while the words before them differ, as do the
words after what they share.

Maximal pairs come from the tree of common-prefix intervals over a text's
sorted suffixes, from the leaves up.  An interval keeps its places in lists by
the word to their left, and joining two intervals pairs only places from lists
of different words.  A pair whose distance is small against the words it
shares spans exactly one run, so nothing has to be extended.  Pairs at several
periods' distance span the same run; the smallest distance is its period.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words and holds its period at least this many times.
LEAST_WORDS = 6
LEAST_ROUNDS = 4
#: The fewest words that the two places of a run's pair can share.
LEAST_SHARED = LEAST_WORDS - LEAST_WORDS // LEAST_ROUNDS
#: Texts are searched together, up to so many words at once; a longer text is searched alone.
WORDS_AT_ONCE = 200_000

RUN = "struct<start:long,length:long,period:long>"


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in the order of the words that follow, and how many words each
    shares with the place before it in that order.

    The order is refined by doubling: places tied on their next ``width`` words
    are told apart by the words after those.  Each text must end with a word
    found nowhere else, so that nothing is shared across texts.
    """
    order = np.argsort(words, kind="stable")
    keys, slots = words[order], np.arange(len(words))
    suffixes, ranks = np.empty_like(order), np.empty_like(order)
    levels, width = [], 1
    while len(order):
        suffixes[slots] = order
        first = np.concatenate([[True], keys[1:] != keys[:-1]])
        ranks[order] = np.maximum.accumulate(np.where(first, slots, 0))
        levels.append(ranks.astype(np.int32))
        tied = ~(first & np.concatenate([first[1:], [True]]))
        order, slots = order[tied], slots[tied]
        keys = ranks[order] * len(words) + ranks[order + width]
        by_key = np.argsort(keys, kind="stable")
        order, keys, width = order[by_key], keys[by_key], 2 * width
    one, other = suffixes[:-1].copy(), suffixes[1:].copy()
    shared = np.zeros(len(words), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        same = np.flatnonzero(levels[level][one] == levels[level][other])
        one[same] += 1 << level
        other[same] += 1 << level
        shared[same + 1] += 1 << level
    return suffixes, shared


class Interval:
    """Places that share their next words, in order: all of them, and by left word."""

    def __init__(self, place: int, left: int):
        self.places, self.by_left = [place], {left: [place]}

    def add(self, place: int, left: int) -> None:
        insort(self.places, place)
        insort(self.by_left.setdefault(left, []), place)

    def partners(self, place: int, left: int, words: list[int], reach: int) -> list[int]:
        """Places at most ``reach`` away whose left word is another one.

        Places that close, with so many words in common, lie whole periods
        apart.  So all but the first of them have the same left word, and two
        lists at most are concerned: that of the first and that of the next.
        """
        found = []
        at = bisect_left(self.places, place - reach)
        if at < len(self.places) and self.places[at] < place and words[self.places[at] - 1] != left:
            found.append(self.places[at])
        at = bisect_right(self.places, place, at)
        if at < len(self.places) and self.places[at] <= place + reach and words[self.places[at] - 1] != left:
            same_left = self.by_left[words[self.places[at] - 1]]
            found += same_left[bisect_right(same_left, place) : bisect_right(same_left, place + reach)]
        return found


def maximal_pairs(words: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``(first place, distance, shared words)`` of every maximal pair that spans a run."""
    suffixes, shared = sorted_suffixes(words)
    shared[shared < LEAST_SHARED] = 0
    used = np.flatnonzero((shared > 0) | (np.append(shared[1:], 0) > 0))
    words = words.tolist()
    open_intervals: list[tuple[Interval, int]] = []
    current = None
    for place, common in zip(suffixes[used].tolist() + [0], shared[used].tolist() + [0]):
        while open_intervals and open_intervals[-1][1] >= common:
            other, depth = open_intervals.pop()
            small, large = sorted((current, other), key=lambda interval: len(interval.places))
            for one in small.places:
                for partner in large.partners(one, words[one - 1], words, depth // (LEAST_ROUNDS - 1)):
                    if depth + abs(partner - one) >= LEAST_WORDS:
                        yield min(one, partner), abs(partner - one), depth
            for one in small.places:
                large.add(one, words[one - 1])
            current = large
        if common:
            open_intervals.append((current, common))
        current = Interval(place, words[place - 1])


def runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of each text's runs, by start and period."""
    numbers: dict[bytes, int] = {}
    coded = [np.array([numbers.setdefault(word, len(numbers)) for word in text] + [-1], np.int64) for text in texts]
    # A word counts as another one in every text, and -1 ends the text.
    words = np.concatenate([codes + 1 + at * (len(numbers) + 1) for at, codes in enumerate(coded)])
    starts = np.cumsum([0] + [len(codes) for codes in coded])
    periods: dict[tuple[int, int], int] = {}
    for place, distance, shared in maximal_pairs(words):
        run = place, shared + distance
        periods[run] = min(distance, periods.get(run, distance))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for (place, length), period in periods.items():
        at = int(np.searchsorted(starts, place, "right")) - 1
        found[at].append((place - int(starts[at]), length, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return b" ".join([words[at] for at in np.flatnonzero(kept)]) if runs else b" ".join(words)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, runs, text``: each text's runs, and the text without
    their repeats.

    Words are what white space separates, and the new text joins them by single
    spaces.  ``runs`` is ordered by start, then period; start and length count
    words, from 0.  Runs may overlap; a word goes if any run repeats it.  A null
    or empty text has no words, no runs and an empty new text.  Every row is
    treated by itself, so repeated rows give repeated results, and only
    ``doc_id`` and ``text`` are read.
    """

    def portions(texts: list[bytes | None]) -> Iterator[list[list[bytes]]]:
        portion, size = [], 0
        for text in texts:
            words = (text or b"").split()
            if portion and size + len(words) > WORDS_AT_ONCE:
                yield portion
                portion, size = [], 0
            portion.append(words)
            size += len(words)
        if portion:
            yield portion

    def run(batches):
        run_type = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        for batch in batches:
            done = 0
            for texts in portions(batch.column(1).cast(pa.binary()).to_pylist()):
                runs = runs_of(texts)
                listed = [[dict(zip(("start", "length", "period"), one)) for one in each] for each in runs]
                collapsed = pa.array(map(without_repeats, texts, runs), pa.binary())
                columns = [
                    batch.column(0).slice(done, len(texts)),
                    pa.array(map(len, texts), pa.int64()),
                    pa.array(listed, pa.list_(run_type)),
                    collapsed.cast(pa.string(), safe=False),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])
                done += len(texts)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, f"doc_id long, n_words long, runs array<{RUN}>, text string"
    )


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, the one that holds its period most
    often, and digests of all runs and of the collapsed text."""
    more_rounds = "best is null or run.length * best.period > best.length * run.period"
    listed = "concat(run.start, ',', run.length, ',', run.period, '\\n')"
    return (
        collapse_runs(documents)
        .withColumn("best", F.expr(f"reduce(runs, cast(null as {RUN}), (best, run) -> if({more_rounds}, run, best))"))
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            "best.start",
            "best.length",
            "best.period",
            F.expr("1000 * best.length div best.period").alias("exponent_milli"),
            F.expr(f"sha2(array_join(transform(runs, run -> {listed}), ''), 256)").alias("runs_sha256"),
            F.sha2("text", 256).alias("collapsed_sha256"),
        )
    )
