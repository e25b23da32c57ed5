"""Scores texts with a small causal self-attention model over subword ids.

The model reads a text subword by subword and predicts each from those before it:
first its class, then which one of the class it is.  The most frequent subwords are
classes of their own, the others share classes by frequency.  Long texts are cut into
windows that overlap, so that every subword is scored once and always with context.

Tasks cut what they read into blocks of bounded size and keep each as a file of
numbered words.  Only a block's distinct words travel: they are counted over the
corpus, and the counts return to the block, so no task holds the whole vocabulary.
The model learns from all training texts: in each round every task goes on from the
same weights with a part of its blocks' texts, and the mean of what they reach,
weighted by subwords, starts the next round.
"""

from __future__ import annotations

import io
import itertools
import random
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.shards import Shard, open_shard
from contrail.llm.subwords import encoder, vocabulary_path
from contrail.sources.tables import new_output_dir, read_table

#: Subwords a window reads and scores: as many as 64 and 48 words have, and more.
WINDOW = 160
STEP = 120
WIDTH = 16
FREQUENT = 127
SHARED_CLASSES = 32
BLOCK_BYTES = 8_000_000
ROUNDS = 4
#: Small corpora are read again until each task has made so many steps in a round.
LEAST_STEPS = 100
BATCH = 32
RATE = 0.1
PART = 1 << 14
END = b""
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
_WORDS = "block long, place int, word binary, n long"


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case (A to Z only), then the end."""
    return [*(text or "").encode("utf-8").lower().split(), END]


def subword_lists(words: list[bytes], vocabulary: str) -> pa.ListArray:
    """The subword ids of each word; the end has one id of its own, after all others."""
    known = encoder(vocabulary)
    ids = [known.encode_word(w) if w else known.size.to_bytes(4, "little") for w in words]
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, ids)], dtype=np.int32) // 4, np.frombuffer(b"".join(ids), "<i4"))


def windows_of(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over one text: what each reads, counted from 1 with 0 before the text, and
    what follows its last STEP positions, -1 past the end."""
    starts = np.arange(0, len(numbers), STEP)[:, None]
    before = WINDOW - STEP + 1
    read = np.zeros(starts[-1, 0] + WINDOW + 1, np.int32)
    read[before:before + len(numbers)] = numbers + 1
    wanted = np.full(starts[-1, 0] + STEP, -1, np.int32)
    wanted[:len(numbers)] = numbers
    return read[starts + np.arange(WINDOW)], wanted[starts + np.arange(STEP)]


@dataclass
class AttentionModel:
    weights: dict[str, np.ndarray]
    numbers: np.ndarray  # of each subword id, the most frequent first; ids never met share the last
    bounds: np.ndarray  # first number of each class, and the end

    def log_chances(self, read: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Natural logarithm of the chance of each number in ``wanted``; 0 where that is -1."""
        out = np.zeros(wanted.shape)
        there = wanted >= 0
        out[there] = _predict(self.weights, self.bounds, _attend(self.weights, read)[-1][there], wanted[there])
        last = self.bounds[-1] - 1
        out[wanted == last] -= np.log(max(1, np.count_nonzero(self.numbers == last)))
        return out

    def slopes(self, read: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the mean negative log-likelihood of ``wanted``."""
        w = self.weights
        x, q, k, v, attention, h = _attend(w, read)
        there = wanted >= 0
        out: dict[str, np.ndarray] = {}
        dh = np.zeros_like(h)
        _predict(w, self.bounds, h[there], wanted[there], out)
        dh[there] = out.pop("h")
        ds = dh @ v.transpose(0, 2, 1)
        ds -= np.einsum("bij,bij->bi", ds, attention)[..., None]
        ds *= attention
        ds /= np.float32(WIDTH ** 0.5)
        dq, dk, dv = ds @ k, ds.transpose(0, 2, 1) @ q, attention.transpose(0, 2, 1) @ dh
        dx = dk @ w["k"].T + dv @ w["v"].T
        dx[:, -STEP:] += dh + dq @ w["q"].T
        flat = lambda a: a.reshape(-1, WIDTH)
        out |= {"q": flat(x[:, -STEP:]).T @ flat(dq), "k": flat(x).T @ flat(dk), "v": flat(x).T @ flat(dv)}
        order = np.argsort(read, axis=None)
        rows, starts = np.unique(read.ravel()[order], return_index=True)
        out["read"] = np.zeros_like(w["read"])
        out["read"][rows] = np.add.reduceat(flat(dx)[order], starts)
        return out


_AGE = np.arange(WINDOW - STEP, WINDOW)[:, None] - np.arange(WINDOW)
_MASK = np.where(_AGE >= 0, -0.02 * _AGE, -1e9).astype(np.float32)


def _attend(w: dict[str, np.ndarray], read: np.ndarray) -> tuple[np.ndarray, ...]:
    x = w["read"][read]
    own = x[:, -STEP:]
    q, k, v = own @ w["q"], x @ w["k"], x @ w["v"]
    scores = (q / np.float32(WIDTH ** 0.5)) @ k.transpose(0, 2, 1)
    scores += _MASK
    scores -= scores.max(axis=-1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=-1, keepdims=True)
    return x, q, k, v, scores, scores @ v + own


def _choose(h: np.ndarray, out: np.ndarray, bias: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log chances of ``wanted`` among the rows of ``out``, and the slopes of their negative sum."""
    logits = h @ out.T + bias
    logits -= logits.max(axis=-1, keepdims=True)
    at = np.arange(len(h)), wanted
    chosen = logits[at]
    np.exp(logits, out=logits)
    norm = logits.sum(axis=-1)
    logits /= norm[:, None]
    logits[at] -= 1
    return chosen - np.log(norm), logits


def _predict(w: dict[str, np.ndarray], bounds: np.ndarray, h: np.ndarray, wanted: np.ndarray,
             slopes: dict[str, np.ndarray] | None = None) -> np.ndarray:
    """Log chances of ``wanted`` after ``h``; fills ``slopes`` with those of the mean loss."""
    kind = np.searchsorted(bounds, wanted, "right") - 1
    chances, d = _choose(h, w["class"], w["class_bias"], kind)
    if slopes is not None:
        d /= np.float32(len(h))
        slopes |= {"class": d.T @ h, "class_bias": d.sum(axis=0), "h": d @ w["class"],
                   "own": np.zeros_like(w["own"]), "own_bias": np.zeros_like(w["own_bias"])}
    order = np.argsort(kind, kind="stable")
    edges = np.searchsorted(kind[order], np.arange(len(bounds)))
    for c in np.flatnonzero((np.diff(edges) > 0) & (np.diff(bounds) > 1)):
        rows, own = order[edges[c]:edges[c + 1]], slice(bounds[c], bounds[c + 1])
        some, d = _choose(h[rows], w["own"][own], w["own_bias"][own], wanted[rows] - bounds[c])
        chances[rows] += some
        if slopes is not None:
            d /= np.float32(len(h))
            slopes["own"][own], slopes["own_bias"][own] = d.T @ h[rows], d.sum(axis=0)
            slopes["h"][rows] += d @ w["own"][own]
    return chances


def new_model(counts: np.ndarray, seed: int = 0) -> AttentionModel:
    """A model that knows how often each subword id occurs, and nothing of context yet."""
    met = np.count_nonzero(counts)
    order = np.argsort(-counts, kind="stable")[:met]
    numbers = np.full(len(counts), met, np.int32)
    numbers[order] = np.arange(met)
    bounds = np.arange(met + 2)
    if met > FREQUENT:
        shared = np.geomspace(FREQUENT, met + 1, SHARED_CLASSES + 1).round().astype(int)
        bounds = np.unique([*range(FREQUENT), *shared])
    shares = np.append(counts[order], 0) + 0.5
    by_class = np.add.reduceat(shares, bounds[:-1])
    draw = np.random.default_rng(seed)
    small = lambda *shape: (draw.normal(size=shape) * 0.1).astype(np.float32)
    return AttentionModel({
        "read": small(met + 2, WIDTH), "q": small(WIDTH, WIDTH), "k": small(WIDTH, WIDTH), "v": small(WIDTH, WIDTH),
        "class": small(len(by_class), WIDTH), "class_bias": np.log(by_class / shares.sum()).astype(np.float32),
        "own": small(met + 1, WIDTH), "own_bias": np.log(shares / np.repeat(by_class, np.diff(bounds))).astype(np.float32),
    }, numbers, bounds)


def improve(model: AttentionModel, squares: dict[str, np.ndarray], read: np.ndarray, wanted: np.ndarray) -> None:
    """One step on a batch of windows; ``squares`` sums the squared slopes so far."""
    for name, slope in model.slopes(read, wanted).items():
        squares[name] += slope * slope
        model.weights[name] -= np.float32(RATE) * slope / np.sqrt(squares[name])


def _block_texts(rows: pa.Table, words: pa.Table, numbers: np.ndarray) -> list[np.ndarray]:
    """Each text of a block as numbers of its subwords."""
    texts, ids = rows["words"].combine_chunks(), words["ids"].combine_chunks()
    of_words = ids.take(texts.flatten())
    ends = np.append(0, np.cumsum(of_words.value_lengths().to_numpy()))[np.cumsum(texts.value_lengths().to_numpy())]
    return np.split(numbers[of_words.flatten().to_numpy()], ends[:-1])


def _all_windows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The windows of all texts, what to score in them, and the text each belongs to."""
    read, wanted = zip(*map(windows_of, texts))
    return np.concatenate(read), np.concatenate(wanted), np.repeat(np.arange(len(texts)), [*map(len, read)])


def learn_attention(spark: SparkSession, folder: str, blocks: list[int], ids: int) -> AttentionModel:
    """Learn from all training texts of ``blocks``, whose words have subword ids below ``ids``."""
    tasks = max(1, min(len(blocks), spark.sparkContext.defaultParallelism))
    each_task = spark.range(0, tasks, 1, tasks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task in (t for b in batches for t in b.column(0).to_pylist()):
            counts = np.zeros(ids, np.int64)
            for block in blocks[task::tasks]:
                words = _read_table(folder, f"{block}-words")
                lists = words["ids"].combine_chunks()
                n = np.repeat(words["n"].to_numpy(), lists.value_lengths().to_numpy())
                counts += np.bincount(lists.flatten().to_numpy(), n, ids).astype(np.int64)
            met = np.flatnonzero(counts)
            yield pa.record_batch({"id": met, "n": counts[met]})

    counts = np.zeros(ids, np.int64)
    for r in each_task.mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[r.id] = r.n
    model = new_model(counts)
    squares = {n: np.full_like(a, 1e-8) for n, a in model.weights.items()}
    for n in range(ROUNDS):
        parts = each_task.mapInArrow(lambda batches, n=n: _learn_part(batches, folder, blocks, tasks, n, model, squares),
                                     "part int, tokens long, weights binary")
        means = parts.groupBy("part").applyInArrow(_weighted_mean, "part int, weights binary").collect()
        if means:
            reached = np.frombuffer(b"".join(r.weights for r in sorted(means)), np.float32)
            arrays = [*model.weights.values(), *squares.values()]
            for array, new in zip(arrays, np.split(reached, np.cumsum([a.size for a in arrays])[:-1])):
                array[...] = new.reshape(array.shape)
    return model


def _learn_part(batches: Iterator[pa.RecordBatch], folder: str, blocks: list[int], tasks: int, n: int,
                model: AttentionModel, squares: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Learn from every ROUNDS-th training text of a task's blocks, from the ``n``-th on."""
    for task in (t for b in batches for t in b.column(0).to_pylist()):
        draw = np.random.default_rng((n, task))
        steps = tokens = 0
        model = AttentionModel({k: a.copy() for k, a in model.weights.items()}, model.numbers, model.bounds)
        squares = {k: a.copy() for k, a in squares.items()}
        again = True
        while again:
            before = steps
            for block in blocks[task::tasks]:
                rows = _read_table(folder, f"{block}-texts")
                training = np.flatnonzero(~rows["held_out"].to_numpy())[n::ROUNDS]
                if not len(training):
                    continue
                read, wanted, _ = _all_windows(_block_texts(rows.take(training), _read_table(folder, f"{block}-words"), model.numbers))
                tokens += np.count_nonzero(wanted >= 0) if not before else 0
                order = draw.permutation(len(read))
                for at in range(0, len(read), BATCH):
                    improve(model, squares, read[order[at:at + BATCH]], wanted[order[at:at + BATCH]])
                    steps += 1
            again = before < steps < LEAST_STEPS
        if steps:
            reached = np.concatenate([a.ravel() for a in (*model.weights.values(), *squares.values())])
            for part, at in enumerate(range(0, len(reached), PART)):
                yield pa.record_batch({"part": pa.array([part], pa.int32()), "tokens": pa.array([tokens], pa.int64()),
                                       "weights": pa.array([reached[at:at + PART].tobytes()], pa.binary())})


def _weighted_mean(key: tuple, rows: pa.Table) -> pa.Table:
    tokens = rows["tokens"].to_numpy()
    # Sums depend on the order of rows, which may differ from run to run.
    weights = sorted(zip(tokens.tolist(), rows["weights"].to_pylist()))
    mean = sum(np.frombuffer(w, np.float32) * (n / tokens.sum()) for n, w in weights)
    return pa.table({"part": pa.array([key[0].as_py()], pa.int32()), "weights": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})


def score_texts(docs: DataFrame, vocabulary: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id``, ``text``, ``held_out``).

    Learns from the rows that are not held out.  ``base_score`` uses word counts
    alone, ``score`` the attention model.  ``n_tokens`` counts words and the
    end, ``n_known`` those met in training, ``train_tokens`` all met there.  Null and
    empty texts have the end only; repeated rows are scored each; other columns
    are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", "held_out")
    folder = new_output_dir(spark, "word-counts")
    docs.mapInArrow(lambda batches: _number_words(batches, folder, vocabulary, block_bytes), _WORDS
                    ).write.parquet(f"{folder}/words")
    words = spark.read.schema(_WORDS).parquet(f"{folder}/words")
    words.groupBy("word").agg(F.sum("n").alias("n")).write.parquet(f"{folder}/counts")
    counts = spark.read.schema("word binary, n long").parquet(f"{folder}/counts")
    met = counts.where("n > 0").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).first()
    total = met.n or 0
    norm = np.log10(total + 0.5 * (met.words + 1))
    blocks = sorted(r.block for r in words.where("place = 0").select("block").collect())
    model = learn_attention(spark, folder, blocks, encoder(vocabulary).size + 1)

    def score(key: tuple, known: pa.Table) -> pa.Table:
        rows, ids = (_read_table(folder, f"{key[0].as_py()}-{part}") for part in ("texts", "words"))
        n = np.zeros(len(ids))
        n[known["place"].to_numpy()] = known["n"].to_numpy()
        seen = np.log10(n + 0.5)
        lists = rows["words"].combine_chunks()
        texts = np.split(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy())[:-1])
        return pa.table({
            "doc_id": rows["doc_id"], "held_out": rows["held_out"],
            "n_tokens": pa.array(map(len, texts), pa.int64()),
            "n_known": pa.array([int(np.count_nonzero(n[t])) for t in texts], pa.int64()),
            "train_tokens": pa.array([total] * len(texts), pa.int64()),
            "base_score": pa.array([float(seen[t].sum() - len(t) * norm) for t in texts], pa.float64()),
            "score": pa.array(text_scores(model, _block_texts(rows, ids, model.numbers)), pa.float64())})

    known = words.select("block", "place", "word").join(counts, "word").select("block", "place", "n")
    return known.groupBy("block").applyInArrow(score, SCORES)


def text_scores(model: AttentionModel, texts: list[np.ndarray]) -> np.ndarray:
    """Log10 probability of each text; windows of several texts are scored together."""
    read, wanted, whose = _all_windows(texts)
    sums = [model.log_chances(read[at:at + BATCH], wanted[at:at + BATCH]).sum(axis=1) for at in range(0, len(read), BATCH)]
    return np.bincount(whose, np.concatenate(sums)) / np.log(10)


def _write_table(folder: str, name: str, table: pa.Table) -> None:
    data = io.BytesIO()
    pq.write_table(table, data, compression="zstd")
    out = Shard(folder, name)
    out.write(data.getvalue())
    out.commit()


def _read_table(folder: str, name: str) -> pa.Table:
    with open_shard(folder, name) as source:
        return pq.read_table(source)


def _number_words(batches, folder: str, vocabulary: str, block_bytes: int):
    """Cut texts into blocks.  Writes each block's texts as numbers of its distinct words,
    and these words' subwords; returns the words with their training counts.

    A repeated task makes blocks of other names, which nothing refers to unless
    its rows are the ones that count.
    """
    places: dict[bytes, int] = {}
    texts: list[tuple] = []
    size = 0
    partition = TaskContext.get().partitionId() << 43
    made = itertools.count()

    def block() -> pa.RecordBatch:
        # In the order of the texts, whatever the attempt.
        name = partition | next(made) << 30 | random.SystemRandom().getrandbits(30)
        doc_ids, held_out, numbers = zip(*texts)
        words = list(places)
        training = np.concatenate([np.zeros(0, np.int32), *(t for t, held in zip(numbers, held_out) if not held)])
        n = np.bincount(training, minlength=len(words)).astype(np.int64)
        _write_table(folder, f"{name}-words", pa.table({"ids": subword_lists(words, vocabulary), "n": n}))
        _write_table(folder, f"{name}-texts", pa.table({
            "doc_id": pa.array(doc_ids, pa.int64()), "held_out": pa.array(held_out, pa.bool_()),
            "words": pa.ListArray.from_arrays(np.cumsum([0, *map(len, numbers)], dtype=np.int32), np.concatenate(numbers))}))
        return pa.record_batch({
            "block": pa.array(np.full(len(words), name, np.int64)), "place": np.arange(len(words), dtype=np.int32),
            "word": pa.array(words, pa.binary()), "n": n})

    for batch in batches:
        for doc_id, text, held_out in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            words = words_of(text.as_py())
            texts.append((doc_id, held_out, np.array([places.setdefault(w, len(places)) for w in words], np.int32)))
            size += sum(map(len, words)) + len(words)
            if size >= block_bytes:
                yield block()
                places.clear()
                texts.clear()
                size = 0
    if texts:
        yield block()


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of the whole ``documents`` table, a fifth of which is held out of training."""
    docs = read_table(spark, sf_dir, "documents", ["doc_id", "text"])
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score_texts(docs.withColumn("held_out", held_out), vocabulary_path())
