"""Licence scan by a suffix automaton over licence notices.

A generalised suffix automaton holds every run of words of every notice and
phrase. A text streams through it once: after each word the automaton knows
the longest run ending there that some notice contains. Long runs that follow
one another in the text and in a notice chain into a span, and a notice counts
as found when its span covers enough of its words. So reworded, shortened and
re-wrapped notices are found too. The short phrases are found wherever their
words stand consecutively.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paramjoin.llm.documents import read_documents, text_bytes
from paramjoin.llm.license_texts import NOTICES, PHRASES

#: Runs of at least this many words count towards a notice.
LEAST_RUN = 4
#: A notice is found when this share of its words is covered.
LEAST_COVER = 0.6
#: Runs chain over at most this many other words in the text.
MOST_GAP = 12

#: Bytes that are no part of a word (ASCII other than letters and digits) become spaces; A-Z become a-z.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


class Match(NamedTuple):
    """Words start to end (excluded) of the text that notice `label` covers to the share `cover`."""
    label: str
    start: int
    end: int
    cover: float


def words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class LicenceAutomaton:
    """Suffix automaton of all notices and phrases. A state stands for the runs with the same set of ends."""

    def __init__(self, notices: Mapping[str, str] = NOTICES, phrases: Mapping[str, str] = PHRASES):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: The notices that hold a state's runs, with the word where they first end in each.
        self.place: list[dict[str, int]] = [{}]
        self.sizes = {label: len(words(text.encode())) for label, text in notices.items()}
        for label, text in notices.items():
            self._add(words(text.encode()), label)
        for text in phrases:
            self._add(words(text.encode()), None)
        self.phrases = [[] for _ in self.next]
        for text, label in phrases.items():
            phrase, state = words(text.encode()), 0
            for word in phrase:
                state = self.next[state][word]
            self.phrases[state].append((len(phrase), label))
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.phrases[state] = self.phrases[state] + self.phrases[self.link[state]]

    def _add(self, text: list[bytes], label: str | None) -> None:
        last = 0
        for at, word in enumerate(text):
            last = self._extend(last, word)
            state = last
            while label and state and label not in self.place[state]:
                self.place[state][label] = at
                state = self.link[state]

    def _extend(self, last: int, word: bytes) -> int:
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, known, word)
        new = self._state({}, self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            known = self.next[last][word]
            exact = self.length[known] == self.length[last] + 1
            self.link[new] = known if exact else self._split(last, known, word)
        return new

    def _state(self, following: dict[bytes, int], length: int) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(0)
        self.place.append({})
        return len(self.next) - 1

    def _split(self, last: int, known: int, word: bytes) -> int:
        """A state of its own for the shorter runs of a state."""
        short = self._state(dict(self.next[known]), self.length[last] + 1)
        self.place[short] = dict(self.place[known])
        self.link[short], self.link[known] = self.link[known], short
        while last >= 0 and self.next[last].get(word) == known:
            self.next[last][word] = short
            last = self.link[last]
        return short

    def scan(self, text: list[bytes]) -> tuple[list[tuple[int, str]], list[Match]]:
        """Starts and labels of all phrases, and the notices found."""
        found, runs = [], []
        follow, link, lengths, state, run = self.next, self.link, self.length, 0, 0
        for at, word in enumerate(text):
            after = follow[state].get(word)
            if after is None:
                if run >= LEAST_RUN:
                    runs.append((at - run, at, state))
                while after is None and state:
                    state = link[state]
                    run = lengths[state]
                    after = follow[state].get(word)
                if after is None:
                    continue
            state = after
            run += 1
            for size, label in self.phrases[state]:
                if size <= run:
                    found.append((at + 1 - size, label))
        if run >= LEAST_RUN:
            runs.append((len(text) - run, len(text), state))
        return found, self._chained(runs)

    def _chained(self, runs: list[tuple[int, int, int]]) -> list[Match]:
        """Chain runs that go on in the same notice; keep chains that cover enough of it.

        A run that goes back in the notice may repeat words of a clause or begin
        the notice anew. So the chains before it stay open and it opens another;
        of chains that share words the one that covers most counts.
        """
        # By label and the last word reached in the notice: start, end, words covered, end of the last run seen.
        open_chains: dict[str, dict[int, list[int]]] = {}
        closed: dict[str, list[Match]] = {}

        def close(label: str, chain: list[int]) -> None:
            start, end, covered, _ = chain
            if covered >= LEAST_COVER * self.sizes[label]:
                closed.setdefault(label, []).append(Match(label, start, end, min(1.0, covered / self.sizes[label])))

        for start, end, label, last in ((s, e, *held) for s, e, state in runs for held in self.place[state].items()):
            chains, longest = {}, None
            for reached, chain in open_chains.get(label, {}).items():
                if start - chain[3] > MOST_GAP:
                    close(label, chain)
                    continue
                chain[3] = end
                if last <= reached:
                    chains[reached] = chain
                    continue
                chain[2] += min(end - max(start, chain[1]), last - reached)
                chain[1] = end
                if longest and longest[2] >= chain[2]:
                    chain, longest = longest, chain
                if longest:
                    close(label, longest)
                longest = chain
            longest = longest or [start, end, end - start, end]
            if last in chains:
                low, longest = sorted((chains[last], longest), key=lambda c: c[2])
                close(label, low)
            open_chains[label] = chains | {last: longest}
        for label, chains in open_chains.items():
            for chain in chains.values():
                close(label, chain)
        # Licences share clauses. Of notices over the same words the one that explains most of them counts, so the
        # words that tell two licences apart decide; if those are missing, the shorter notice.
        out: list[Match] = []
        every = [m for matches in closed.values() for m in matches]
        for match in sorted(every, key=lambda m: (-round(m.cover * self.sizes[m.label]), -m.cover, m.start)):
            at = bisect_left(out, match.start, key=lambda m: m.start)
            if (at == 0 or out[at - 1].end <= match.start) and (at == len(out) or match.end <= out[at].start):
                out.insert(at, match)
        return out


def find_licences(docs: DataFrame, automaton: LicenceAutomaton | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per input row: its id and `found`, a struct of n_words, `phrases`
    (array of start and label) and `notices` (array of label, start, end, cover).

    Places count words from 0. A missing or empty text has no words. Texts are
    scanned whole, row by row, without a shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton or LicenceAutomaton())
    phrase = pa.struct([("start", pa.int64()), ("label", pa.string())])
    notice = pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("cover", pa.float64())])

    def scan(texts: pa.Array) -> pa.Array:
        sizes, phrases, notices = [], [], []
        for text in texts.to_pylist():
            own = words(text)
            places, matches = shared.value.scan(own)
            sizes.append(len(own))
            phrases.append([{"start": s, "label": label} for s, label in places])
            notices.append([m._asdict() for m in matches])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(phrases, pa.list_(phrase)), pa.array(notices, pa.list_(notice))],
            ["n_words", "phrases", "notices"])

    found = F.arrow_udf(scan, "struct<n_words:bigint,phrases:array<struct<start:bigint,label:string>>,"
                              "notices:array<struct<label:string,start:bigint,end:bigint,cover:double>>>")
    return docs.select(id_col, found(text_bytes(text_col)).alias("found"))


def licence_report(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases, labels and the best cover per document; a phrase covers itself fully."""
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, more = F.col("found.phrases.label"), F.col("found.notices.label")
    return find_licences(read_documents(spark, folder)).select(
        "doc_id", "found.n_words", F.size("found.phrases").cast("long").alias("n_base"),
        F.array_min("found.phrases.start").alias("first_word"), F.array_max("found.phrases.start").alias("last_word"),
        listed(base).alias("base_labels"), listed(F.array_union(base, more)).alias("labels"),
        F.when(F.size("found.phrases") > 0, 1.0)
         .otherwise(F.coalesce(F.array_max("found.notices.cover"), F.lit(0.0))).alias("score"))
