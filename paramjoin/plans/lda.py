"""Topic-model (LDA) jobs: the two-part data join, word-topic weights, token
topic draws, histograms, and the Dirichlet posterior steps that close the loop.

Data: ``lda_blocks`` rows hold the words of one document inside one word
block (local ids 0..WBS-1 plus counts); ``lda_docs`` holds versioned
document-topic probabilities; the model ``lda_topic_rows`` holds, per (block,
topic), the probabilities of the block's words.

The model is used in transposed form: one vector of topic probabilities per
global word id (``word_id = block * WBS + local word``), so a document word
meets exactly one small model row instead of a whole block matrix. Per-
document work shares one hash partitioning on ``doc_id``: block rows are
partitioned by document once, and the de-duplication, the word counts, the
join with the latest document probabilities and the per-document topic
counts all reuse it. Every token draw is a keyed hash of (seed, doc, word,
token), so a recomputed partition draws the same topics.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paramjoin.functions.arrays import UNROLLED_WIDTH
from paramjoin.functions.random import (categorical, dirichlet_draw, element_keys, gamma_draw,
                                        np_uniform, open_uniform, row_key, uniform)
from paramjoin.operators.latest import latest_one
from paramjoin.operators.model_join import DEFAULT_MAX_BROADCAST_ROWS, fits_broadcast
from paramjoin.operators.quarantine import first_failure, write_split
from paramjoin.session import job_dir, stored
from paramjoin.sources.tables import read_table

WORDS_PER_BLOCK = 100
TOPICS = 20
BLOCKS = 50
#: About as many document words as one task holds, however large the table is.
WORDS_PER_TASK = 1 << 19


# --------------------------------------------------------------------------- data side

def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """One row per (doc_id, word_block_id), partitioned by doc_id.

    Repeated block rows are exact copies. Partitioning by doc_id first lets
    every later per-document step reuse this one shuffle. A block's words take
    far more room once they are rows with topic weights, so their number, not
    the size of the shuffle, decides how many tasks share them.
    """
    words = blocks.agg(F.sum(F.size("words"))).first()[0] or 0
    spark = blocks.sparkSession
    tasks = -(-words // WORDS_PER_TASK)
    few = tasks <= spark.sparkContext.defaultParallelism
    # With fewer tasks than other shuffles have, a join would deal the rows again.
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = blocks.repartition("doc_id") if few else blocks.repartition(max(tasks, least), "doc_id")
    return dealt.dropDuplicates(["doc_id", "word_block_id"])


def doc_word_counts(blocks: DataFrame, wbs: int = WORDS_PER_BLOCK) -> DataFrame:
    """(doc_id, word_id, count): summed occurrences per document and global word."""
    return word_counts(distinct_blocks(blocks), wbs)


def word_counts(distinct: DataFrame, wbs: int = WORDS_PER_BLOCK) -> DataFrame:
    """:func:`doc_word_counts` of blocks that don't repeat."""
    b = distinct.where(F.size("words") == F.size("counts"))
    e = b.select("doc_id", "word_block_id",
                 F.explode(F.arrays_zip("words", "counts")).alias("z"))
    e = e.select("doc_id",
                 (F.col("word_block_id") * F.lit(wbs) + F.col("z.words")).cast("int").alias("word_id"),
                 F.col("z.counts").alias("c"))
    return (e.where(F.col("word_id").isNotNull())
             .groupBy("doc_id", "word_id").agg(F.sum("c").cast("long").alias("count"))
             .where(F.col("count") > 0))


def latest_docs(docs: DataFrame) -> DataFrame:
    """The newest row per doc_id (repeats collapse, later versions win)."""
    return latest_one(docs, ["doc_id"], "updated_at")


def usable_docs(docs: DataFrame, topics: int = TOPICS) -> DataFrame:
    """Latest doc_probs per document, kept only with ``topics`` non-null values."""
    latest = latest_docs(docs)
    ok = (F.col("doc_probs").isNotNull() & (F.size("doc_probs") == topics)
          & ~F.exists("doc_probs", lambda v: v.isNull()))
    return latest.where(ok).select("doc_id", "doc_probs")


def two_part_assemble(blocks: DataFrame, docs: DataFrame) -> DataFrame:
    """Block word lists joined to their document's latest probabilities."""
    latest = latest_docs(docs).select("doc_id", "doc_probs")
    return distinct_blocks(blocks).join(latest, "doc_id").select(
        "doc_id", "word_block_id", "words", "counts", "doc_probs")


# --------------------------------------------------------------------------- model side

def topic_count(topic_rows: DataFrame) -> int:
    """1 + the largest topic id of a model table of checked size."""
    n, t = topic_rows.limit(DEFAULT_MAX_BROADCAST_ROWS + 1).agg(
        F.count(F.lit(1)), F.max("topic_id")).first()
    if n > DEFAULT_MAX_BROADCAST_ROWS:
        t = topic_rows.agg(F.max("topic_id")).first()[0]
    return int(t) + 1 if t is not None else 0


def _by_index(entries: Column, key: str, value: str, n: int) -> Column:
    """Array of length n whose element t is ``value`` of the entry with key t.

    Where every key from 0 to n - 1 has its entry, sorting puts each in its
    place; only rows with gaps are searched key by key.
    """
    placed = F.sort_array(entries)
    whole = ((F.size(F.array_distinct(F.transform(entries, lambda e: e[key]))) == n)
             & (F.size(entries) == n) & (F.get(placed, n - 1)[key] == n - 1))
    return F.when(whole, F.transform(placed, lambda e: e[value])).otherwise(
        F.transform(F.sequence(F.lit(0), F.lit(n - 1)),
                    lambda t: F.get(F.filter(entries, lambda e: e[key] == t), 0)[value]))


def word_topic_vectors(topic_rows: DataFrame, wbs: int = WORDS_PER_BLOCK,
                       topics: int | None = None) -> DataFrame:
    """(word_id, topic_probs): the model transposed to one vector per word."""
    n = topics if topics is not None else topic_count(topic_rows)
    e = topic_rows.select("topic_id", "word_block_id",
                          F.posexplode("probs").alias("i", "p"))
    e = e.select((F.col("word_block_id") * F.lit(wbs) + F.col("i")).cast("int").alias("word_id"),
                 "topic_id", "p")
    return (e.groupBy("word_id")
             .agg(F.collect_list(F.struct("topic_id", "p")).alias("__l"))
             .select("word_id", _by_index(F.col("__l"), "topic_id", "p", n).alias("topic_probs")))


def block_assembly(topic_rows: DataFrame) -> DataFrame:
    """(word_block_id, topic_probs): one topic-by-word matrix per block."""
    n = topic_count(topic_rows)
    return (topic_rows.groupBy("word_block_id")
                      .agg(F.collect_list(F.struct("topic_id", "probs")).alias("__l"))
                      .select("word_block_id",
                              _by_index(F.col("__l"), "topic_id", "probs", n).alias("topic_probs")))


def _join_words(left: DataFrame, vectors: DataFrame, how: str = "inner") -> DataFrame:
    """Join on word_id; broadcast the word vectors only when their size is bounded."""
    small = fits_broadcast(vectors)
    return left.join(F.broadcast(vectors) if small else vectors, "word_id", how)


def word_topic_weights(blocks: DataFrame, docs: DataFrame, topic_rows: DataFrame,
                       topics: int = TOPICS, wbs: int = WORDS_PER_BLOCK) -> DataFrame:
    """(doc_id, word_id, count, weights): weights[t] = doc_probs[t] * phi[t][word]."""
    return weights_for_counts(doc_word_counts(blocks, wbs), usable_docs(docs, topics),
                              word_topic_vectors(topic_rows, wbs), topics)


def weights_for_counts(counts: DataFrame, usable: DataFrame, vectors: DataFrame,
                       topics: int = TOPICS) -> DataFrame:
    """Topic weights for (doc_id, word_id, count) rows, given the usable
    document probabilities and the per-word topic vectors."""
    withdoc = counts.join(usable, "doc_id")
    joined = _join_words(withdoc, vectors)
    return joined.select("doc_id", "word_id", "count", _products(topics).alias("weights"))


def _products(topics: int) -> Column:
    """doc_probs times topic_probs, topic by topic; few topics are unrolled, which code generation compiles."""
    if topics > UNROLLED_WIDTH:
        return F.slice(F.zip_with("doc_probs", "topic_probs", lambda a, b: a * b), 1, topics)
    return F.array(*(F.get("doc_probs", t) * F.get("topic_probs", t) for t in range(topics)))


# --------------------------------------------------------------------------- draws

_TOKEN_SCHEMA = "doc_id bigint, word_id int, token int, topic_id int"
#: Weights and draws are held for this many (row or token, topic) cells at a time.
MATRIX_CELLS = 1 << 20
#: Counts up to this are split over topics trial by trial.
MOST_TRIALS = 16


def _weight_matrix(col: pa.Array, n: int, topics: int) -> np.ndarray:
    """Dense n x topics matrix of a list<double> column; NaN where a row is
    NULL, shorter than ``topics`` or holds a NULL element."""
    lens = pc.fill_null(pc.list_value_length(col), 0).to_numpy(zero_copy_only=False)
    vals = pc.list_flatten(col).to_numpy(zero_copy_only=False).astype(np.float64)
    w = np.full((n, topics), np.nan)
    row = np.repeat(np.arange(n), lens)
    pos = np.arange(row.size) - np.repeat(np.cumsum(lens) - lens, lens)
    keep = pos < topics
    w[row[keep], pos[keep]] = vals[keep]
    return w


def _row_slices(topics: int):
    """Cuts Arrow batches so that a rows x topics matrix has at most ``MATRIX_CELLS`` cells."""
    step = max(1, MATRIX_CELLS // topics)

    def cut(batches):
        for rb in batches:
            for at in range(0, rb.num_rows, step):
                part = rb.slice(at, step)
                counts = np.maximum(pc.fill_null(part.column("count"), 0)
                                    .to_numpy(zero_copy_only=False).astype(np.int64), 0)
                yield part, counts, _weight_matrix(part.column("weights"), part.num_rows, topics)
    return cut


def _ids(rb: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(rb.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                 for c in ("doc_id", "word_id"))


def _first_above(cum: np.ndarray, row: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each token the number of its row's running sums that don't exceed the target, by halving."""
    low, high = np.zeros(len(row), np.int64), np.full(len(row), cum.shape[1])
    for _ in range(cum.shape[1].bit_length()):
        middle = (low + high) // 2
        right = (low < high) & (cum[row, np.minimum(middle, cum.shape[1] - 1)] <= target)
        low, high = np.where(right, middle + 1, low), np.where(right, high, middle)
    return low


def _token_batches(seed: int, topics: int, keep_weights: str | None = None):
    """Expand (doc_id, word_id, count, weights) rows to tokens and draw every
    token's topic in numpy, a bounded number of tokens at a time. The column
    that ``keep_weights`` names repeats the weights on each token."""
    seed_key = np.uint64(seed & 0xFFFFFFFFFFFFFFFF)
    step = max(1, MATRIX_CELLS // topics)

    def fn(batches):
        for rb, counts, w in _row_slices(topics)(batches):
            docs, words = _ids(rb)
            cum = np.cumsum(w, axis=1)
            total = cum[:, -1]
            positive = w > 0
            last = np.where(positive.any(axis=1),
                            topics - 1 - np.argmax(positive[:, ::-1], axis=1), -1)
            ends = np.cumsum(counts)
            for at in range(0, int(ends[-1]), step):
                place = np.arange(at, min(at + step, int(ends[-1])))
                rep = np.searchsorted(ends, place, side="right")
                token = place - (ends - counts)[rep] + 1
                doc, word = docs[rep], words[rep]
                key = element_keys(element_keys(element_keys(np.full(rep.size, seed_key), doc),
                                                word), token)
                target = np_uniform(key, 0) * total[rep]
                k = _first_above(cum, rep, target)
                k = np.where(k < topics, k, last[rep])
                ok = (total[rep] > 0) & (k >= 0)
                out = {"doc_id": pa.array(doc, pa.int64()), "word_id": pa.array(word.astype(np.int32), pa.int32()),
                       "token": pa.array(token.astype(np.int32), pa.int32()),
                       "topic_id": pa.array(np.where(ok, k, 0).astype(np.int32), pa.int32(), mask=~ok)}
                if keep_weights:
                    out[keep_weights] = rb.column("weights").take(pa.array(rep))
                yield pa.RecordBatch.from_pydict(out)
    return fn


def _split_batches(seed: int, topics: int):
    """One multinomial draw per (doc_id, word_id, count, weights) row, keyed by (seed, doc, word).

    Small counts are drawn trial by trial, all rows of a slice at once; a
    larger count takes one draw from a generator of its own.
    """
    def fn(batches):
        bits = np.random.Philox(key=0)
        draw, fresh = np.random.Generator(bits), bits.state
        for rb, counts, w in _row_slices(topics)(batches):
            docs, words = _ids(rb)
            keys = element_keys(element_keys(np.full(len(docs), np.uint64(seed)), docs), words)
            total = w.sum(axis=1)
            usable = (counts > 0) & (total > 0) & np.isfinite(total)
            w = np.where(w > 0, w, 0.0)
            few = np.flatnonzero(usable & (counts <= MOST_TRIALS))
            row = np.repeat(few, counts[few])
            trial = np.arange(len(row)) - np.repeat(np.cumsum(counts[few]) - counts[few], counts[few])
            cum = np.cumsum(w, axis=1)
            last = topics - 1 - np.argmax(w[:, ::-1] > 0, axis=1)
            topic = _first_above(cum, row, np_uniform(element_keys(keys[row], trial), 0) * cum[row, -1])
            cell, n = np.unique(row * topics + np.minimum(topic, last[row]), return_counts=True)
            rows, drawn, n = [cell // topics], [cell % topics], [n]
            for i in np.flatnonzero(usable & (counts > MOST_TRIALS)):
                fresh["state"]["key"][0] = keys[i]
                bits.state = fresh
                possible = np.flatnonzero(w[i])
                own = draw.multinomial(counts[i], w[i, possible] / w[i, possible].sum())
                got = np.flatnonzero(own)
                rows.append(np.full(len(got), i))
                drawn.append(possible[got])
                n.append(own[got])
            rows = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(docs[rows]), pa.array(words[rows].astype(np.int32)),
                 pa.array(np.concatenate(drawn).astype(np.int32)), pa.array(np.concatenate(n).astype(np.int64))],
                names=["doc_id", "word_id", "topic_id", "n"])
    return fn


def assign_tokens(weights: DataFrame, seed: int = 5, topics: int = TOPICS, keep_weights: str | None = None) -> DataFrame:
    """One row per token (1..count) with a topic drawn from the word's weights.

    Runs per partition on Arrow batches: the expansion to tokens, the keyed
    hash uniforms of (seed, doc, word, token) and the search in the
    running sums of the weights are vectorised numpy. A word whose weights
    are all zero (or missing) gets NULL topics. ``keep_weights`` names a
    further column for the word's weights, if they are wanted on each token.
    """
    schema = _TOKEN_SCHEMA + (f", {keep_weights} array<double>" if keep_weights else "")
    return _draw_columns(weights).mapInArrow(_token_batches(seed, topics, keep_weights), schema)


def _draw_columns(weights: DataFrame) -> DataFrame:
    return weights.select("doc_id", F.col("word_id").cast("int"), F.col("count").cast("long"),
                          "weights")


def two_part_assign(blocks: DataFrame, docs: DataFrame, topic_rows: DataFrame,
                    seed: int = 5, topics: int = TOPICS) -> DataFrame:
    return assign_tokens(word_topic_weights(blocks, docs, topic_rows, topics), seed, topics)


def topic_histogram(assignments: DataFrame, wbs: int = WORDS_PER_BLOCK) -> DataFrame:
    """Tokens per (doc_id, word_block_id, topic_id)."""
    return (assignments.where(F.col("topic_id").isNotNull())
                       .groupBy("doc_id", F.floor(F.col("word_id") / wbs).cast("int")
                                .alias("word_block_id"), "topic_id")
                       .agg(F.count(F.lit(1)).alias("n")))


def multinomial_counts(blocks: DataFrame, docs: DataFrame, topic_rows: DataFrame,
                       seed: int = 19, topics: int = TOPICS) -> DataFrame:
    """Per (doc, word) a multinomial split of its count across topics.

    One draw per document word, however large its count: no token rows are
    made and nothing is shuffled after the weights. A word whose weights are
    all zero gives no row.
    """
    weights = word_topic_weights(blocks, docs, topic_rows, topics)
    return _draw_columns(weights).mapInArrow(_split_batches(seed, topics),
                                             "doc_id bigint, word_id int, topic_id int, n bigint")


# --------------------------------------------------------------------------- reports

def doc_topic_summary(blocks: DataFrame, docs: DataFrame, topic_rows: DataFrame, k: int = 5,
                      topics: int = TOPICS) -> DataFrame:
    """Each document's ``k`` topics with the largest expected share of its tokens.

    A token of a word belongs to a topic with the word's normalised topic
    weight; nothing is drawn. Words whose weights are all zero are left out.
    """
    w = word_topic_weights(blocks, docs, topic_rows, topics) \
        .withColumn("total", F.aggregate("weights", F.lit(0.0), lambda a, v: a + v)).where("total > 0")
    per_topic = w.select("doc_id", "count", "total", F.posexplode("weights").alias("topic_id", "w")) \
        .groupBy("doc_id", "topic_id").agg(F.sum(F.col("count") * F.col("w") / F.col("total")).alias("tokens"),
                                           F.sum("count").alias("n_tokens"))
    order = Window.partitionBy("doc_id").orderBy(F.desc("share"), "topic_id")
    return per_topic.where("tokens > 0") \
        .select("doc_id", "topic_id", (F.col("tokens") / F.col("n_tokens")).alias("share"), "n_tokens") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("doc_id", "rank", "topic_id", "share", "n_tokens")


def document_perplexity(blocks: DataFrame, docs: DataFrame, topic_rows: DataFrame,
                        topics: int = TOPICS) -> DataFrame:
    """Log-likelihood and perplexity of every document's words under its topics.

    Document probabilities are scaled to sum to 1 first. A word of
    probability 0, or one that the model doesn't hold, makes the
    log-likelihood minus infinity.
    """
    add = lambda a, v: a + v
    scaled = usable_docs(docs, topics).withColumn("total", F.aggregate("doc_probs", F.lit(0.0), add)) \
        .where("total > 0")
    words = _join_words(doc_word_counts(blocks).join(scaled, "doc_id"),
                        word_topic_vectors(topic_rows, topics=topics), "left")
    p = F.aggregate(F.zip_with("doc_probs", "topic_probs", lambda a, b: a * b), F.lit(0.0), add) / F.col("total")
    return words.select("doc_id", "count", F.when(p > 0, F.log(p)).otherwise(float("-inf")).alias("log_p")) \
        .groupBy("doc_id").agg(F.sum("count").alias("n_tokens"), F.sum(F.col("count") * F.col("log_p")).alias("loglik")) \
        .select("doc_id", "n_tokens", "loglik", F.exp(-F.col("loglik") / F.col("n_tokens")).alias("perplexity"))


def best_shares(counts: np.ndarray, probs: np.ndarray, within: float = 5e-4, most: int = 20_000) -> np.ndarray:
    """Topic shares that maximise the mean log-likelihood of a document's words, up to ``within``.

    ``probs`` has a row of topic probabilities per word. The likelihood is
    concave: the greatest gain that any one topic promises bounds what is missing.
    """
    counts = counts / counts.sum()
    shares = np.full(probs.shape[1], 1 / probs.shape[1])
    for _ in range(most):
        gain = (counts / (probs @ shares)) @ probs
        if gain.max() - 1 <= within:
            break
        shares *= gain
    return shares / shares.sum()


def _fit_shares(rows: list[pa.RecordBatch], topics: int) -> pa.RecordBatch:
    """The best shares of whole documents; ``place`` is 1 at the first word of each."""
    words = pa.Table.from_batches(rows).combine_chunks()
    starts = np.flatnonzero(words["place"].to_numpy() == 1)
    counts = words["count"].to_numpy()
    probs = words["probs"].combine_chunks().flatten().to_numpy().reshape(-1, topics)
    shares = [best_shares(c.astype(float), p) for c, p in zip(np.split(counts, starts[1:]), np.split(probs, starts[1:]))]
    return pa.record_batch([words["doc_id"].combine_chunks().take(pa.array(starts)), pa.array(np.add.reduceat(counts, starts)),
                            pa.array(shares, pa.list_(pa.float64()))], names=["doc_id", "n_tokens", "doc_probs"])


def infer_documents(blocks: DataFrame, topic_rows: DataFrame, topics: int = TOPICS) -> DataFrame:
    """(doc_id, n_tokens, doc_probs): the topic shares that fit each new document best, from its words alone.

    Words that no topic knows are left out; documents without other words give no row.
    The words of a document reach Python one after the other, in batches of
    bounded size: gathered into one value, with the probabilities of all topics
    beside each word, they would fill memory and disk.
    """
    known = F.exists("topic_probs", lambda p: p > 0)
    words = _join_words(doc_word_counts(blocks), word_topic_vectors(topic_rows, topics=topics)).where(known)
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("word_id"))
    rows = words.select("doc_id", "count", F.transform("topic_probs", lambda p: F.coalesce(p, F.lit(0.0))).alias("probs"),
                        place.alias("place"))

    def shares(batches):
        held = []
        for batch in batches:
            starts = np.flatnonzero(batch["place"].to_numpy() == 1)
            if len(starts):
                # The last document of a batch may go on in the next one.
                whole = [*held, batch.slice(0, starts[-1])]
                if any(part.num_rows for part in whole):
                    yield _fit_shares(whole, topics)
                held, batch = [], batch.slice(starts[-1])
            held.append(batch)
        if held:
            yield _fit_shares(held, topics)

    return rows.mapInArrow(shares, "doc_id bigint, n_tokens bigint, doc_probs array<double>")


def topic_counts_per_doc(assignments: DataFrame, topics: int = TOPICS) -> DataFrame:
    """(doc_id, n_tokens, counts[topics]) over assigned tokens.

    Counts travel as rows of the topics that occur; the others are filled in last.
    """
    per = assignments.where(F.col("topic_id").isNotNull()).groupBy("doc_id", "topic_id").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("doc_id").agg(F.sum("n").alias("n_tokens"), F.collect_list(
            F.struct(F.col("topic_id").cast("int").alias("t"), F.col("n").cast("double").alias("n"))).alias("found"))
    absent = F.array_except(F.sequence(F.lit(0), F.lit(topics - 1)), F.transform("found", lambda e: e["t"]))
    whole = F.sort_array(F.concat("found", F.transform(absent, lambda t: F.struct(t.alias("t"), F.lit(0.0).alias("n")))))
    return per.select("doc_id", "n_tokens", F.transform(whole, lambda e: e["n"]).alias("counts"))


def doc_step(assignments: DataFrame, seed: int = 23, prior: float = 1.0,
             topics: int = TOPICS) -> DataFrame:
    """New doc_probs per document: one Dirichlet(c_t + prior) draw."""
    per_doc = topic_counts_per_doc(assignments, topics)
    shapes = F.transform("counts", lambda c: c + F.lit(prior))
    per_doc = per_doc.select("doc_id", "n_tokens", shapes.alias("__shape"),
                             row_key(seed, "doc", F.col("doc_id")).alias("__key"))
    return per_doc.select("doc_id", "n_tokens",
                          dirichlet_draw(F.col("__shape"), F.col("__key")).alias("doc_probs"))


def word_posterior(assignments: DataFrame, topic_rows: DataFrame, seed: int = 29,
                   prior: float = 1.0, wbs: int = WORDS_PER_BLOCK) -> DataFrame:
    """New topic-word rows: per topic one Dirichlet(n_tw + prior) draw over the
    whole vocabulary, normalised over all words, then split into block rows.

    The vocabulary is the model's own layout (every (block, topic) row and
    position). One gamma draw per (topic, word), a tiny per-topic total
    broadcast back for the normalisation, and a regroup into block rows.
    """
    n_tw = (assignments.where(F.col("topic_id").isNotNull())
                       .groupBy("topic_id", "word_id").agg(F.count(F.lit(1)).alias("n")))
    elems = topic_rows.select("word_block_id", "topic_id", F.posexplode("probs").alias("i", "__p"))
    elems = elems.select("word_block_id", "topic_id", "i",
                         (F.col("word_block_id") * F.lit(wbs) + F.col("i")).cast("int")
                         .alias("word_id"))
    grid = elems.join(n_tw, ["topic_id", "word_id"], "left")
    grid = grid.select("word_block_id", "topic_id", "i",
                       (F.coalesce("n", F.lit(0)).cast("double") + F.lit(prior)).alias("__shape"),
                       row_key(seed, "word", F.col("topic_id"), F.col("word_id")).alias("__key"))
    drawn = grid.select("word_block_id", "topic_id", "i",
                        gamma_draw(F.col("__shape"), F.col("__key")).alias("g"))
    totals = drawn.groupBy(F.col("topic_id").alias("__t")).agg(F.sum("g").alias("__tot"))
    normed = drawn.join(F.broadcast(totals), F.col("topic_id") == F.col("__t")) \
                  .select("word_block_id", "topic_id", "i", (F.col("g") / F.col("__tot")).alias("p"))
    return (normed.groupBy("word_block_id", "topic_id")
                  .agg(F.sort_array(F.collect_list(F.struct("i", "p"))).alias("__l"))
                  .select("word_block_id", "topic_id",
                          F.transform("__l", lambda e: e["p"]).alias("probs")))


# --------------------------------------------------------------------------- start models, checks

def init_word_topic_model(blocks: DataFrame, topics: int = 1250) -> DataFrame:
    """All-ones topic rows, one per (word block, topic); sizes from the data."""
    sizes = blocks.agg(F.max("word_block_id").alias("wb"),
                       F.max(F.array_max("words")).alias("wbs"))
    spark = blocks.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    per_block = (sizes.select(F.explode(F.sequence(F.lit(0), F.col("wb"))).alias("word_block_id"),
                              (F.col("wbs") + 1).alias("wbs"))
                      .repartition(parts, "word_block_id"))
    return per_block.select("word_block_id",
                            F.explode(F.sequence(F.lit(0), F.lit(topics - 1))).alias("topic_id"),
                            F.array_repeat(F.lit(1.0), F.col("wbs").cast("int")).alias("probs"))


def flat_dirichlet(seed: int, key: Column, topics: int = TOPICS) -> Column:
    """Dirichlet(1, ..., 1) draw: normalised Exponential(1) draws.

    Few topics are unrolled into plain expressions, which code generation
    compiles with the total computed once; more are drawn on Arrow batches.
    """
    if topics > UNROLLED_WIDTH:
        return dirichlet_draw(F.array_repeat(F.lit(1.0), topics), row_key(seed, "flat", key))
    e = [-F.log(open_uniform(seed, "flat", key, F.lit(t))) for t in range(topics)]
    total = sum(e[1:], e[0])
    return F.array(*[v / total for v in e])


def init_doc_topics(blocks: DataFrame, seed: int = 31, topics: int = TOPICS) -> DataFrame:
    docs = blocks.select("doc_id").distinct()
    return docs.select("doc_id", flat_dirichlet(seed, F.col("doc_id"), topics).alias("doc_probs"))


def categorical_draw(docs: DataFrame, seed: int = 37) -> DataFrame:
    """One topic per document from its latest topic probabilities."""
    latest = latest_docs(docs)
    u = uniform(seed, "doc_topic", F.col("doc_id"))
    return latest.select("doc_id", categorical(F.col("doc_probs"), u).cast("int").alias("topic_id"))


def validate_docs(docs: DataFrame, topics: int = TOPICS) -> DataFrame:
    p = F.col("doc_probs")
    total = F.aggregate(p, F.lit(0.0), lambda a, v: a + v)
    reason = first_failure([
        ("null_probs", p.isNull()),
        ("length", F.size(p) != topics),
        ("null_element", F.exists(p, lambda v: v.isNull())),
        ("out_of_range", F.exists(p, lambda v: F.isnan(v) | (v < 0) | (v > 1))),
        ("not_normalised", F.abs(total - F.lit(1.0)) > F.lit(1e-4)),
    ])
    return docs.withColumn("reason", reason)


def validate_blocks(blocks: DataFrame, docs: DataFrame, wbs: int = WORDS_PER_BLOCK,
                    n_blocks: int = BLOCKS) -> DataFrame:
    """One row per (doc_id, word_block_id) with the first failed check."""
    b = distinct_blocks(blocks)
    known = docs.select("doc_id").distinct().withColumn("__has_doc", F.lit(True))
    joined = b.join(known, "doc_id", "left")
    words, counts = F.col("words"), F.col("counts")
    reason = first_failure([
        ("bad_block", (F.col("word_block_id") < 0) | (F.col("word_block_id") >= n_blocks)),
        ("empty", F.size(words) == 0),
        ("length_mismatch", F.size(words) != F.size(counts)),
        ("bad_word", F.exists(words, lambda w: w.isNull() | (w < 0) | (w >= wbs))),
        ("repeated_word", F.size(F.array_distinct(words)) != F.size(words)),
        ("bad_count", F.exists(counts, lambda c: c.isNull() | (c <= 0))),
        ("no_document", F.col("__has_doc").isNull()),
    ])
    return joined.withColumn("reason", reason).drop("__has_doc")


# --------------------------------------------------------------------------- iterations

def gibbs_iterations(blocks: DataFrame, docs: DataFrame, topic_rows: DataFrame,
                     out_dir: str, iterations: int = 2, seed: int = 41,
                     topics: int = TOPICS) -> DataFrame:
    """Sweeps of token assignment, document step and topic-word step.

    Every sweep writes the new document and topic tables under ``out_dir``
    and reads them back, so each sweep starts from a short lineage and a
    lost executor never forces a recomputation of earlier sweeps.
    Returns the final topic-word rows with the sweep number.
    """
    spark = blocks.sparkSession
    counts = doc_word_counts(blocks)
    counts_path = f"{out_dir}/counts"
    counts.write.mode("overwrite").parquet(counts_path)
    counts = spark.read.parquet(counts_path)
    cur_docs = usable_docs(docs, topics)
    cur_rows = topic_rows
    for it in range(1, iterations + 1):
        vectors = word_topic_vectors(cur_rows, topics=topics)
        weights = _join_words(counts.join(cur_docs, "doc_id"), vectors).select(
            "doc_id", "word_id", "count", _products(topics).alias("weights"))
        assigned = assign_tokens(weights, seed + it, topics)
        a_path = f"{out_dir}/assign_{it}"
        assigned.write.mode("overwrite").parquet(a_path)
        assigned = spark.read.parquet(a_path)
        d_path, r_path = f"{out_dir}/docs_{it}", f"{out_dir}/rows_{it}"
        doc_step(assigned, seed + 1000 + it, topics=topics).select("doc_id", "doc_probs") \
            .write.mode("overwrite").parquet(d_path)
        word_posterior(assigned, cur_rows, seed + 2000 + it).write.mode("overwrite").parquet(r_path)
        cur_docs = spark.read.parquet(d_path)
        cur_rows = spark.read.parquet(r_path)
    return cur_rows.withColumn("iteration", F.lit(iterations))


# --------------------------------------------------------------------------- jobs on a table folder

def _bdt(spark, base):
    return (read_table(spark, base, "lda_blocks"), read_table(spark, base, "lda_docs"),
            read_table(spark, base, "lda_topic_rows"))


def infer_documents_job(spark: SparkSession, base: str) -> DataFrame:
    return stored(infer_documents(read_table(spark, base, "lda_blocks"), read_table(spark, base, "lda_topic_rows")), "lda_infer_documents")


def doc_word_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return doc_word_counts(read_table(spark, base, "lda_blocks"))


def docs_latest_job(spark: SparkSession, base: str) -> DataFrame:
    """Latest version per document, written as the de-duplicated table."""
    out = job_dir(spark, "lda_docs_latest")
    latest_docs(read_table(spark, base, "lda_docs")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def two_part_assemble_job(spark: SparkSession, base: str) -> DataFrame:
    return two_part_assemble(read_table(spark, base, "lda_blocks"),
                             read_table(spark, base, "lda_docs"))


def word_topic_vectors_job(spark: SparkSession, base: str) -> DataFrame:
    return word_topic_vectors(read_table(spark, base, "lda_topic_rows"))


def block_assembly_job(spark: SparkSession, base: str) -> DataFrame:
    return block_assembly(read_table(spark, base, "lda_topic_rows"))


def word_topic_weights_job(spark: SparkSession, base: str) -> DataFrame:
    return word_topic_weights(*_bdt(spark, base))


def two_part_assign_job(spark: SparkSession, base: str) -> DataFrame:
    """Assemble, match the model, draw every token's topic; write the assignments."""
    out = job_dir(spark, "lda_two_part_assign")
    two_part_assign(*_bdt(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def topic_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    return topic_histogram(two_part_assign(*_bdt(spark, base)))


def doc_step_job(spark: SparkSession, base: str) -> DataFrame:
    """Assign tokens, then write new document probabilities."""
    out = job_dir(spark, "lda_doc_step")
    doc_step(two_part_assign(*_bdt(spark, base))).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def word_posterior_job(spark: SparkSession, base: str) -> DataFrame:
    """Assign tokens, then write the new topic-row model."""
    blocks, docs, rows = _bdt(spark, base)
    out = job_dir(spark, "lda_word_posterior")
    word_posterior(two_part_assign(blocks, docs, rows), rows).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def multinomial_counts_job(spark: SparkSession, base: str) -> DataFrame:
    return multinomial_counts(*_bdt(spark, base))


def doc_topic_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Write the summary table and return it."""
    out = job_dir(spark, "lda_doc_topic_summary")
    doc_topic_summary(*_bdt(spark, base)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def document_perplexity_job(spark: SparkSession, base: str) -> DataFrame:
    return document_perplexity(*_bdt(spark, base))


def init_word_topic_model_job(spark: SparkSession, base: str) -> DataFrame:
    return init_word_topic_model(read_table(spark, base, "lda_blocks"))


def init_doc_topics_job(spark: SparkSession, base: str) -> DataFrame:
    return init_doc_topics(read_table(spark, base, "lda_blocks"))


def categorical_draw_job(spark: SparkSession, base: str) -> DataFrame:
    return categorical_draw(read_table(spark, base, "lda_docs"))


def docs_validate_job(spark: SparkSession, base: str) -> DataFrame:
    """Write clean rows and the quarantine; return the quarantine."""
    out = job_dir(spark, "lda_docs_validate")
    write_split(validate_docs(read_table(spark, base, "lda_docs")), "reason",
                f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine").select("doc_id", "updated_at", "doc_probs",
                                                          "reason")


def blocks_validate_job(spark: SparkSession, base: str) -> DataFrame:
    """Write valid rows and the quarantine; return one row per block key."""
    out = job_dir(spark, "lda_blocks_validate")
    checked = validate_blocks(read_table(spark, base, "lda_blocks"),
                              read_table(spark, base, "lda_docs"))
    write_split(checked, "reason", f"{out}/valid", f"{out}/quarantine")
    valid = spark.read.parquet(f"{out}/valid").select(
        "doc_id", "word_block_id", F.lit(True).alias("valid"),
        F.lit(None).cast("string").alias("reason"))
    bad = spark.read.parquet(f"{out}/quarantine").select(
        "doc_id", "word_block_id", F.lit(False).alias("valid"), "reason")
    return valid.unionByName(bad)


def gibbs_iterations_job(spark: SparkSession, base: str) -> DataFrame:
    out = job_dir(spark, "lda_gibbs_iterations")
    return gibbs_iterations(*_bdt(spark, base), out_dir=out)


# --------------------------------------------------------------------------- equivalent SQL (DuckDB)

_DISTINCT_BLOCKS = """
WITH b AS (SELECT doc_id, word_block_id, any_value(words) AS words, any_value(counts) AS counts
           FROM lda_blocks GROUP BY doc_id, word_block_id)
"""

_COUNTS = _DISTINCT_BLOCKS + """,
e AS (SELECT doc_id, word_block_id * 100 + unnest(words) AS word_id, unnest(counts) AS c
      FROM b WHERE len(words) = len(counts)),
cnt AS (SELECT doc_id, word_id::INTEGER AS word_id, sum(c)::BIGINT AS count FROM e
        WHERE word_id IS NOT NULL GROUP BY doc_id, word_id HAVING sum(c) > 0)
"""

DOC_WORD_COUNTS_SQL = _COUNTS + "SELECT doc_id, word_id, count FROM cnt"

_LATEST_DOCS = """
ld AS (SELECT doc_id, arg_max_null(doc_probs, updated_at) AS doc_probs, max(updated_at) AS updated_at
       FROM lda_docs GROUP BY doc_id)
"""

DOCS_LATEST_SQL = "WITH " + _LATEST_DOCS + "SELECT doc_id, doc_probs, updated_at FROM ld"

TWO_PART_ASSEMBLE_SQL = _DISTINCT_BLOCKS + "," + _LATEST_DOCS + """
SELECT b.doc_id, b.word_block_id, b.words, b.counts, ld.doc_probs FROM b JOIN ld USING (doc_id)
"""

WORD_TOPIC_VECTORS_SQL = """
WITH e AS (SELECT word_block_id * 100 + i - 1 AS word_id, topic_id, probs[i] AS p
           FROM lda_topic_rows, range(1, 101) r(i)),
t AS (SELECT max(topic_id) AS tmax FROM lda_topic_rows)
SELECT word_id::INTEGER AS word_id,
       list_transform(range(0, (SELECT tmax FROM t) + 1),
                      lambda k: list_filter(list(struct_pack(topic_id, p)),
                                            lambda s: s.topic_id = k)[1].p) AS topic_probs
FROM e GROUP BY word_id
"""

BLOCK_ASSEMBLY_SQL = """
WITH t AS (SELECT max(topic_id) AS tmax FROM lda_topic_rows)
SELECT word_block_id,
       list_transform(range(0, (SELECT tmax FROM t) + 1),
                      lambda k: list_filter(list(struct_pack(topic_id, probs)),
                                            lambda s: s.topic_id = k)[1].probs) AS topic_probs
FROM lda_topic_rows GROUP BY word_block_id
"""

WORD_TOPIC_WEIGHTS_SQL = _COUNTS + "," + _LATEST_DOCS + """,
ud AS (SELECT doc_id, doc_probs FROM ld WHERE doc_probs IS NOT NULL AND len(doc_probs) = 20
         AND list_bool_and(list_transform(doc_probs, lambda v: v IS NOT NULL))),
phi AS (SELECT word_block_id * 100 + i - 1 AS word_id, topic_id, probs[i] AS p
        FROM lda_topic_rows, range(1, 101) r(i)),
vec AS (SELECT word_id, list(p ORDER BY topic_id) AS tp FROM phi GROUP BY word_id)
SELECT c.doc_id, c.word_id, c.count,
       list_transform(range(1, 21), lambda t: ud.doc_probs[t] * vec.tp[t]) AS weights
FROM cnt c JOIN ud USING (doc_id) JOIN vec ON vec.word_id = c.word_id
"""

DOC_TOPIC_SUMMARY_SQL = "WITH w AS (" + WORD_TOPIC_WEIGHTS_SQL + """),
p AS (SELECT doc_id, t - 1 AS topic_id, sum(count * weights[t] / list_sum(weights)) AS tokens,
             sum(count) AS n_tokens
      FROM w, range(1, 21) r(t) WHERE list_sum(weights) > 0 GROUP BY doc_id, t),
o AS (SELECT doc_id, row_number() OVER (PARTITION BY doc_id ORDER BY tokens DESC, topic_id) AS rank,
             topic_id, tokens / n_tokens AS share, n_tokens FROM p WHERE tokens > 0)
SELECT doc_id, rank::INTEGER AS rank, topic_id::INTEGER AS topic_id, share, n_tokens::BIGINT AS n_tokens
FROM o WHERE rank <= 5
"""

DOCUMENT_PERPLEXITY_SQL = "WITH w AS (" + WORD_TOPIC_WEIGHTS_SQL + """),
s AS (SELECT doc_id, list_sum(arg_max_null(doc_probs, updated_at)) AS total FROM lda_docs GROUP BY doc_id),
l AS (SELECT doc_id, count, list_sum(weights) / total AS p FROM w JOIN s USING (doc_id) WHERE total > 0),
g AS (SELECT doc_id, sum(count)::BIGINT AS n_tokens,
             sum(count * CASE WHEN p > 0 THEN ln(p) ELSE '-infinity'::DOUBLE END) AS loglik
      FROM l GROUP BY doc_id)
SELECT doc_id, n_tokens, loglik, exp(-loglik / n_tokens) AS perplexity FROM g
"""

DOCS_VALIDATE_SQL = """
SELECT * FROM (
  SELECT doc_id, updated_at, doc_probs, CASE
    WHEN doc_probs IS NULL THEN 'null_probs'
    WHEN len(doc_probs) <> 20 THEN 'length'
    WHEN NOT list_bool_and(list_transform(doc_probs, lambda v: v IS NOT NULL)) THEN 'null_element'
    WHEN NOT list_bool_and(list_transform(doc_probs, lambda v: isfinite(v) AND v >= 0 AND v <= 1))
      THEN 'out_of_range'
    WHEN abs(list_sum(doc_probs) - 1.0) > 1e-4 THEN 'not_normalised' END AS reason
  FROM lda_docs) WHERE reason IS NOT NULL
"""

BLOCKS_VALIDATE_SQL = _DISTINCT_BLOCKS + """
SELECT doc_id, word_block_id, reason IS NULL AS valid, reason FROM (
  SELECT b.doc_id, b.word_block_id, CASE
    WHEN word_block_id < 0 OR word_block_id >= 50 THEN 'bad_block'
    WHEN len(words) = 0 THEN 'empty'
    WHEN len(words) <> len(counts) THEN 'length_mismatch'
    WHEN NOT list_bool_and(list_transform(words, lambda w: w IS NOT NULL AND w >= 0 AND w < 100))
      THEN 'bad_word'
    WHEN len(list_distinct(words)) <> len(words) THEN 'repeated_word'
    WHEN NOT list_bool_and(list_transform(counts, lambda c: c IS NOT NULL AND c > 0)) THEN 'bad_count'
    WHEN b.doc_id NOT IN (SELECT doc_id FROM lda_docs) THEN 'no_document' END AS reason
  FROM b)
"""

INIT_WORD_TOPIC_MODEL_SQL = """
WITH s AS (SELECT max(word_block_id) AS wb, max(list_max(words)) AS wbs FROM lda_blocks)
SELECT b.b::INTEGER AS word_block_id, t.t::INTEGER AS topic_id,
       list_transform(range((SELECT wbs FROM s) + 1), lambda i: 1.0::DOUBLE) AS probs
FROM range((SELECT wb FROM s) + 1) b(b), range(1250) t(t)
"""
