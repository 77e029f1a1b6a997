"""Language-model scores from a hierarchical Pitman-Yor model.

Every word has a restaurant for the words that follow it; all of them share one parent, the
restaurant of single words, whose parent is uniform over the vocabulary and one unknown word
(Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes", 2006).  Tokens
are customers, and the tables they open in a context are customers of the parent.  Gibbs
sweeps lift the customers of one word in one restaurant and seat them again, one after
another; the probabilities of several sweeps are averaged.

Tokens are dealt to tasks by word, so the parent's customers of a word meet in one task.
Frequent words are different on both sides.  As words they are spread further, by context; as
contexts their restaurants reach over all tasks.  So the totals of both are summed up and sent
to every task.  At most ``shared`` words are that frequent, whatever the corpus.  The customers
of all other restaurants go on to one task for each context, with the parent's probability of
their word, and are seated there.

All steps read one shuffle of the tokens.  Seats are drawn from seeds, so a later step that needs
them draws the same again, and what is seated always agrees with the totals: after any context,
the probabilities of the vocabulary and one unknown word add up to 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewscope.llm.shared import read_table, stage_table
from viewscope.llm.simhash import LOWER

# Discount and strength of the context restaurants and of their parent.
DISCOUNT, STRENGTH = 0.8, 2.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.7, 10.0
SWEEPS = 3
# Text per bucket of tokens, and tokens and documents per dealt row: all bound memory.
BUCKET_BYTES, CHUNK_TOKENS, CHUNK_DOCS = 12_000_000, 2_000_000, 32_000
END = xxhash.xxh64_intdigest(b"")
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# In place of a frequent word's number, and in a document's number if it is held out.
RARE, HELD_OUT = 0xFFFF, 0x8000

HEADER = "doc_ids array<long>, held_out array<boolean>, tokens array<int>"
DEALT = f"bucket int, chunk long, words array<long>, sizes array<int>, places binary, contexts binary, docs binary, {HEADER}"
TOTALS = "sweep int, place int, tables long, customers long"
MOVED = "target int, contexts array<long>, seen array<int>, parent array<float>, sizes array<int>, chunks array<long>, docs array<short>"
SUMS = f"chunk long, doc array<short>, unknown array<int>, base array<double>, score array<float>, {HEADER}"
RESULT = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
HEADER_FIELDS = [("doc_ids", pa.list_(pa.int64())), ("held_out", pa.list_(pa.bool_())), ("tokens", pa.list_(pa.int32()))]
DEALT_SCHEMA = pa.schema([("bucket", pa.int32()), ("chunk", pa.int64()), ("words", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                          ("places", pa.binary()), ("contexts", pa.binary()), ("docs", pa.binary()), *HEADER_FIELDS])
MOVED_SCHEMA = pa.schema([("target", pa.int32()), ("contexts", pa.list_(pa.int64())), ("seen", pa.list_(pa.int32())), ("parent", pa.list_(pa.float32())),
                          ("sizes", pa.list_(pa.int32())), ("chunks", pa.list_(pa.int64())), ("docs", pa.list_(pa.int16()))])
SUMS_SCHEMA = pa.schema([("chunk", pa.int64()), ("doc", pa.list_(pa.int16())), ("unknown", pa.list_(pa.int32())), ("base", pa.list_(pa.float64())),
                         ("score", pa.list_(pa.float32())), *HEADER_FIELDS])


def token_codes(text: str | None) -> np.ndarray:
    """Hashes of the lower-cased words of a text, then of its end."""
    words = (text or "").encode().translate(LOWER).split()
    codes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.append(codes, np.uint64(END))


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n``: how often each word hash occurs; summed in each task before the shuffle."""
    def run(batches):
        codes, counts, fresh, size = np.zeros(0, np.uint64), np.zeros(0), [], 0

        def merge():
            new, n = np.unique(np.concatenate(fresh), return_counts=True)
            both, at = np.unique(np.concatenate([codes, new]), return_inverse=True)
            return both, np.bincount(at, np.concatenate([counts, n]), len(both))

        for batch in batches:
            for text in batch.column("text"):
                fresh.append(token_codes(text.as_py()))
                size += len(fresh[-1])
                if size >= CHUNK_TOKENS:
                    (codes, counts), fresh, size = merge(), [], 0
        if fresh:
            codes, counts = merge()
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts.astype(np.int64))], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, random: np.random.Generator) -> np.ndarray:
    """Number of tables after seating each group of customers of one word, one after another.

    ``opening`` is the weight of a new table.  Large groups take their seats in batches of an
    eighth of those who sit already.
    """
    tables = (customers > 0).astype(np.int64)
    seated = tables.copy()
    active = np.flatnonzero(customers > 1)
    while len(active):
        n, t, new = seated[active], tables[active], opening[active]
        group = np.minimum(customers[active] - n, np.maximum(1, n // 8))
        tables[active] = t + random.binomial(group, new / (n - discount * t + new))
        seated[active] = n + group
        active = active[seated[active] < customers[active]]
    return tables


class Vocabulary:
    """What every task knows: the frequent words, sorted, with their counts, and the corpus totals."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, tokens: int, distinct: int):
        order = np.argsort(words)
        self.words, self.counts, self.tokens, self.distinct = words[order], counts[order], tokens, distinct
        # Weight of a new table in the parent, from a first guess of its tables.
        self.opening = (PARENT_STRENGTH + PARENT_DISCOUNT * distinct) / (distinct + 1)

    def find(self, codes: np.ndarray) -> np.ndarray:
        """Place of each code among the frequent words, or ``RARE``."""
        if not len(self.words):
            return np.full(len(codes), RARE)
        at = np.minimum(np.searchsorted(self.words, codes), len(self.words) - 1)
        return np.where(self.words[at] == codes, at, RARE)

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Probability of single words with 0.1 added to each count."""
        return (counts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1))


def lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Consecutive lists of ``values`` that begin at ``starts``."""
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)), pa.int32()), pa.array(values))


def flat(column: pa.ChunkedArray) -> np.ndarray:
    """All values of a column of lists."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False)


def packed(values: np.ndarray) -> bytes:
    """Compressed ``values``: numbers that differ but are unevenly spread, which shuffles alone don't make smaller."""
    return pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def unpacked(column: pa.ChunkedArray, sizes: np.ndarray, kind: type) -> np.ndarray:
    """All values of a column of packed arrays with ``sizes`` values each."""
    parts = (pa.decompress(part, int(n) * np.dtype(kind).itemsize, "zstd", asbytes=True) for part, n in zip(column.to_pylist(), sizes))
    return np.frombuffer(b"".join(parts), kind)


def home(codes: np.ndarray, buckets: int) -> np.ndarray:
    return (codes >> np.uint64(16)) % np.uint64(buckets)


def deal(docs: DataFrame, vocabulary, buckets: int) -> DataFrame:
    """Tokens of ``doc_id, text, held_out`` by bucket: few rows with compact arrays.

    The first row of each chunk of documents also has their ids.
    """
    def send(chunk, texts, ids, held, frequent):
        sizes = np.array([len(t) for t in texts])
        codes = np.concatenate(texts)
        doc = np.repeat((np.arange(len(texts)) | np.where(held, HELD_OUT, 0)).astype(np.uint16), sizes)
        before = np.concatenate([[np.uint64(END)], codes[:-1]])  # a text begins after an end
        place = frequent.find(before).astype(np.uint16)
        spread = np.where(place == RARE, before, codes ^ (before * MULTIPLIER))
        bucket = home(np.where(frequent.find(codes) != RARE, spread, codes), buckets)
        order = np.lexsort((before, codes, bucket))  # equal values side by side take less room
        codes, doc, before, place, bucket = codes[order], doc[order], before[order], place[order], bucket[order]
        header = {"doc_ids": ids, "held_out": held, "tokens": sizes}
        bounds = np.append(np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])), len(codes))
        for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
            words, n = np.unique(codes[a:b], return_counts=True)
            yield {"bucket": int(bucket[a]), "chunk": chunk, "words": words.view(np.int64), "sizes": n.astype(np.int32), "places": packed(place[a:b]),
                   "contexts": packed(before[a:b][place[a:b] == RARE]), "docs": packed(doc[a:b])} | header
            header = {}

    def run(batches):
        # Task and running number tell chunks apart, also those with equal documents.
        chunk, texts, ids, held, size = TaskContext.get().partitionId() << 32, [], [], [], 0
        batch_of = lambda: pa.RecordBatch.from_pylist(list(send(chunk, texts, ids, held, vocabulary.value)), schema=DEALT_SCHEMA)
        for batch in batches:
            for text, doc_id, out in zip(batch.column("text"), batch.column("doc_id").to_pylist(), batch.column("held_out").to_pylist()):
                texts.append(token_codes(text.as_py()))
                ids.append(doc_id)
                held.append(out)
                size += len(texts[-1])
                if size >= CHUNK_TOKENS or len(texts) == CHUNK_DOCS:
                    yield batch_of()
                    chunk, texts, ids, held, size = chunk + 1, [], [], [], 0
        if texts:
            yield batch_of()

    return docs.mapInArrow(run, DEALT)


class Bucket:
    """The tokens of one bucket: distinct words, and pairs of a word and its context.

    ``pair_at`` has the pair of each token, ``word`` the word of each pair.
    """

    def __init__(self, key: int, rows: pa.Table, vocabulary: Vocabulary):
        self.key, self.rows, self.vocabulary = key, rows, vocabulary
        codes = np.repeat(flat(rows["words"]).view(np.uint64), flat(rows["sizes"]))
        self.sizes = np.bincount(pc.list_parent_indices(rows["sizes"].combine_chunks()), flat(rows["sizes"]), rows.num_rows).astype(np.int64)
        place, doc = (unpacked(rows[name], self.sizes, np.uint16) for name in ("places", "docs"))
        before = np.empty(len(codes), np.uint64)
        rare = np.bincount(self.row()[place == RARE], minlength=rows.num_rows)
        before[place == RARE] = unpacked(rows["contexts"], rare, np.uint64)
        before[place != RARE] = vocabulary.words[place[place != RARE]]
        self.doc = (doc % HELD_OUT).astype(np.int16)
        _, first, self.pair_at = np.unique((codes * MULTIPLIER) ^ (before >> np.uint64(1)), return_index=True, return_inverse=True)
        self.context, self.place = before[first], place[first].astype(np.int64)
        self.seen = np.bincount(self.pair_at[doc < HELD_OUT], minlength=len(first))
        words, self.word = np.unique(codes[first], return_inverse=True)
        self.frequent = vocabulary.find(words)
        self.counts = self.with_frequent(np.bincount(self.word, self.seen, len(words)), vocabulary.counts)

    def row(self) -> np.ndarray:
        """The dealt row of each token."""
        return np.repeat(np.arange(self.rows.num_rows), self.sizes)

    def with_frequent(self, own: np.ndarray, shared: np.ndarray) -> np.ndarray:
        """``own`` values of words, but ``shared`` ones of frequent words, whose customers sit in many buckets."""
        known = self.frequent != RARE
        values = own.astype(float)
        values[known] = shared[self.frequent[known]]
        return values

    def sweeps(self):
        """Seats after each sweep: tables of each pair, the parent's customers and tables of each word.

        A new table's weight takes a word's share of all tokens for the parent's probability, and
        half of a frequent context's customers for its tables; tables of other contexts are not
        known here.  Equal rows give equal seats.
        """
        random = np.random.default_rng([0, self.key])
        others = np.append(self.vocabulary.counts * 0.5, 0)[np.minimum(self.place, len(self.vocabulary.counts))]
        opening = (STRENGTH + DISCOUNT * others) * self.vocabulary.share(self.counts)[self.word]
        for _ in range(SWEEPS):
            tables = seat(self.seen, opening, DISCOUNT, random)
            customers = np.bincount(self.word, tables, len(self.counts)).astype(np.int64)
            yield tables, customers, seat(customers, np.full(len(customers), self.vocabulary.opening), PARENT_DISCOUNT, random)

    def chances(self, totals: pa.Table):
        """For each sweep: its tables, those of all frequent contexts, and the parent's probability of each word."""
        rows, shared = totals["totals"].combine_chunks().flatten(), self.vocabulary
        sweep, place, tables, customers = (rows.field(name).to_numpy() for name in ("sweep", "place", "tables", "customers"))
        for i, (own, seated, opened) in enumerate(self.sweeps()):
            now, rest = (sweep == i) & (place != RARE), (sweep == i) & (place == RARE)
            in_context, in_parent = np.zeros(len(shared.words), np.int64), np.zeros(len(shared.words), np.int64)
            in_context[place[now]], in_parent[place[now]] = tables[now], customers[now]
            parent_tables = seat(in_parent, np.full(len(in_parent), shared.opening), PARENT_DISCOUNT, np.random.default_rng([1, i]))
            new = (PARENT_STRENGTH + PARENT_DISCOUNT * (parent_tables.sum() + tables[rest].sum())) / (shared.distinct + 1)
            back = self.with_frequent(seated - PARENT_DISCOUNT * opened, in_parent - PARENT_DISCOUNT * parent_tables)
            yield own, in_context, (back + new) / (PARENT_STRENGTH + in_parent.sum() + customers[rest].sum())


def count_tables(vocabulary):
    """For each sweep and frequent word, the tables in its restaurant and its customers in the
    parent; in place ``RARE``, the parent's tables and customers of all other words."""
    def run(key, rows):
        bucket, found = Bucket(key[0].as_py(), rows, vocabulary.value), []
        n, rare = len(vocabulary.value.words), bucket.frequent == RARE
        known = bucket.place != RARE
        for i, (tables, customers, parent_tables) in enumerate(bucket.sweeps()):
            opened = np.bincount(bucket.place[known], tables[known], n)
            seated = np.bincount(bucket.frequent[~rare], customers[~rare], n)
            some = np.flatnonzero((opened > 0) | (seated > 0))
            found.append(pa.table({"sweep": pa.array(np.full(len(some) + 1, i), pa.int32()), "place": pa.array(np.append(some, RARE), pa.int32()),
                                   "tables": np.append(opened[some], parent_tables[rare].sum()).astype(np.int64),
                                   "customers": np.append(seated[some], customers[rare].sum()).astype(np.int64)}))
        return pa.concat_tables(found)

    return run


def score_frequent(vocabulary):
    """Sums for the documents of each dealt row; scores only of tokens that follow a frequent word."""
    def run(key, rows, totals):
        if not rows.num_rows:
            return SUMS_SCHEMA.empty_table()
        bucket = Bucket(key[0].as_py(), rows, vocabulary.value)
        known = bucket.place != RARE
        place, word, seen, chance = bucket.place[known], bucket.word[known], bucket.seen[known], 0
        for tables, in_context, parent in bucket.chances(totals):
            back = (STRENGTH + DISCOUNT * in_context[place]) * parent[word]
            chance += (seen - DISCOUNT * tables[known] + back) / (STRENGTH + vocabulary.value.counts[place])
        scores = np.zeros(len(known))
        scores[known] = np.log10(chance / SWEEPS)
        slots, slot = np.unique(bucket.row() * HELD_OUT + bucket.doc, return_inverse=True)
        starts = np.searchsorted(slots // HELD_OUT, np.arange(rows.num_rows))
        total = lambda values: np.bincount(slot, values[bucket.pair_at], len(slots))
        return pa.Table.from_arrays([rows["chunk"], lists((slots % HELD_OUT).astype(np.int16), starts), lists(total((bucket.counts == 0)[bucket.word]).astype(np.int32), starts),
                                     lists(total(np.log10(vocabulary.value.share(bucket.counts))[bucket.word]), starts),
                                     lists(total(scores).astype(np.float32), starts), *(rows[name] for name, _ in HEADER_FIELDS)], schema=SUMS_SCHEMA)

    return run


def move_to_contexts(vocabulary, buckets: int):
    """Pairs whose context is not frequent, for the task of that context, with the documents of their tokens."""
    def run(key, rows, totals):
        if not rows.num_rows:
            return MOVED_SCHEMA.empty_table()
        bucket = Bucket(key[0].as_py(), rows, vocabulary.value)
        parent = sum(parent for _, _, parent in bucket.chances(totals)) / SWEEPS
        target = home(bucket.context, buckets)
        pairs = np.flatnonzero(bucket.place == RARE)
        pairs = pairs[np.lexsort((bucket.context[pairs], target[pairs]))]
        rank = np.full(len(target), len(pairs))
        rank[pairs] = np.arange(len(pairs))
        tokens = np.flatnonzero(bucket.place[bucket.pair_at] == RARE)
        tokens = tokens[np.argsort(rank[bucket.pair_at[tokens]], kind="stable")]
        sizes = np.bincount(rank[bucket.pair_at[tokens]], minlength=len(pairs))
        targets, starts = np.unique(target[pairs], return_index=True)
        first = np.append(0, np.cumsum(sizes))[starts]
        return pa.Table.from_arrays([pa.array(targets.astype(np.int32)), lists(bucket.context[pairs].view(np.int64), starts),
                                     lists(bucket.seen[pairs].astype(np.int32), starts), lists(parent[bucket.word[pairs]].astype(np.float32), starts),
                                     lists(sizes.astype(np.int32), starts), lists(rows["chunk"].to_numpy()[bucket.row()[tokens]], first),
                                     lists(bucket.doc[tokens], first)], schema=MOVED_SCHEMA)

    return run


def score_others(key, rows):
    """Seat the customers of whole restaurants and sum up the scores of their tokens by document."""
    contexts, context = np.unique(flat(rows["contexts"]), return_inverse=True)
    seen, parent = flat(rows["seen"]).astype(np.int64), flat(rows["parent"]).astype(float)
    order = np.lexsort((parent, seen, context))  # the same seats in whichever order rows arrive
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    context, seen, parent = context[order], seen[order], parent[order]
    total = lambda values: np.bincount(context, values, len(contexts))[context]
    customers, tables, chance = total(seen), total(seen > 0), 0
    random = np.random.default_rng([2, key[0].as_py()])
    for _ in range(SWEEPS):
        own = seat(seen, (STRENGTH + DISCOUNT * tables) * parent, DISCOUNT, random)
        tables = total(own)
        chance += (seen - DISCOUNT * own + (STRENGTH + DISCOUNT * tables) * parent) / (STRENGTH + customers)
    scores = np.repeat(np.log10(chance / SWEEPS)[place], flat(rows["sizes"]))
    chunks, chunk = np.unique(flat(rows["chunks"]), return_inverse=True)
    slots, slot = np.unique(chunk * HELD_OUT + flat(rows["docs"]), return_inverse=True)
    starts = np.searchsorted(slots // HELD_OUT, np.arange(len(chunks)))
    nothing = np.zeros(len(slots))
    return pa.Table.from_arrays([pa.array(chunks), lists((slots % HELD_OUT).astype(np.int16), starts), lists(nothing.astype(np.int32), starts),
                                 lists(nothing, starts), lists(np.bincount(slot, scores).astype(np.float32), starts),
                                 *(pa.nulls(len(chunks), kind) for _, kind in HEADER_FIELDS)], schema=SUMS_SCHEMA)


def add_up(rows: pa.Table) -> pa.Table:
    """One row per document of a chunk, from its sums in every bucket."""
    doc_ids, held_out, tokens = (rows[name].combine_chunks().flatten() for name, _ in HEADER_FIELDS)
    doc = flat(rows["doc"])
    total = lambda name: np.bincount(doc, flat(rows[name]), len(doc_ids))
    return pa.table({"doc_id": doc_ids, "held_out": held_out, "n_tokens": tokens.cast(pa.int64()),
                     "n_known": tokens.to_numpy() - total("unknown").astype(np.int64),
                     "base_score": total("base"), "score": total("score")})


def score_documents(docs: DataFrame, shared: int = 50_000) -> DataFrame:
    """Log10 probability of every whole text under a model learned from the rows not held out.

    ``docs`` has ``doc_id``, ``text`` and ``held_out``; a null text is an empty one, and a null
    ``held_out`` counts as false.  Returns one row for each: ``doc_id, held_out, n_tokens`` (words
    and one end), ``n_known`` (those seen in learning), ``train_tokens`` (of the corpus),
    ``base_score`` (single words with 0.1 added to each count) and ``score`` (the model).
    The perplexity of a text is ``10 ** (-score / n_tokens)``.

    Words with at least ``1 / shared`` of all tokens count as frequent (``shared`` < 65,535).  That decides
    where customers are seated; every word that was seen has its restaurant.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    counts = stage_table(count_words(docs.where("NOT held_out")), "vocabulary")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    frequent = counts.where(F.col("n") * shared >= tokens).toPandas()
    vocabulary = spark.sparkContext.broadcast(Vocabulary(frequent["word"].to_numpy(np.int64).view(np.uint64), frequent["n"].to_numpy(np.int64), tokens, distinct))
    buckets = int((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES) + 1

    dealt = deal(docs, vocabulary, buckets)
    totals = (dealt.groupBy("bucket").applyInArrow(count_tables(vocabulary), TOTALS)
              .groupBy("sweep", "place").agg(F.sum("tables").alias("tables"), F.sum("customers").alias("customers"))
              .agg(F.collect_list(F.struct("sweep", "place", "tables", "customers")).alias("totals"))
              .select("totals", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket")).groupBy("bucket"))
    both = dealt.groupBy("bucket").cogroup(totals)
    moved = both.applyInArrow(move_to_contexts(vocabulary, buckets), MOVED)
    scored = (both.applyInArrow(score_frequent(vocabulary), SUMS).union(moved.groupBy("target").applyInArrow(score_others, SUMS))
              .groupBy("chunk").applyInArrow(add_up, RESULT))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; one in ten, by a checksum of its id, is held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs.select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string")) % 10 == 0).alias("held_out")))
