"""Near duplicates by a chosen-path join on word shingles.

Every text becomes a sketch of up to 128 of its shingles. Sets that share a sampled token meet in a
bucket; buckets are compared by brute force, and large ones split again on further shared tokens.
Runs with other samples repeat this until the target recall. Sketches only tell which texts belong to
one group, by links that hold it together; inside a group texts are compared by their whole shingle
sets, so that an estimate never decides on a link. A large group is first held against one of its
texts: all texts close enough to that one are linked to each other as well, and only the rest is
compared further.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import components
from starloom.llm.rows import key_of, with_own_keys
from starloom.llm.storage import checkpointed
from starloom.llm.words import Words, mix, pieces, window_hashes, within_text, words_of

SHINGLE = 5
SIMILARITY = 0.8
#: Chance that a run misses no more than this share of the pairs at the threshold.
RECALL = 0.998
#: Most texts with a shingle that are counted pair by pair; where more have it, a matrix product counts them.
SMALL_BUCKET = 24
#: Largest bucket that is compared by brute force at once.
CROWDED_BUCKET = 4096
#: Words and texts of a part of a group; a larger group is compared part by part.
PART_WORDS, PART_TEXTS = 1 << 20, 1024
#: A bucket is split again if the last split left at most this share of the one before; else its sets share too much to part.
SHRINKS = 1 / 8
#: The shares in which sets differ obey the triangle inequality. So two texts this similar to a third are linked, and
#: none of them is linked to a text that is less similar to the third than REMOTE. Both leave room for rounding.
CLOSE, REMOTE = (1 + SIMILARITY) / 2 + 1e-9, (3 * SIMILARITY - 1) / 2 - 1e-9
_BINS = 128
#: Sketches agree to a few hundredths with the sets.
_CANDIDATE = SIMILARITY - 0.15
_NONE = np.uint64(2**64 - 1)


def _shingles(words: Words) -> np.ndarray:
    """Sorted distinct values with the text's index in the upper 16 bits, a shingle's hash below."""
    at = within_text(words, SHINGLE)
    hashes, rows = (window_hashes(words.hashes, SHINGLE)[at] if len(at) else np.zeros(0, np.uint64)), words.text_of[at]
    brief = np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE))  # a short text is one shingle
    if len(brief):
        odd = np.arange(3, 3 + 2 * SHINGLE, 2, dtype=np.uint64)
        whole = [np.bitwise_xor.reduce(words.hashes[a:b] * odd[: b - a]) for a, b in zip(words.first[brief], words.first[brief + 1])]
        hashes, rows = np.concatenate([hashes, mix(np.array(whole, np.uint64))]), np.concatenate([rows, brief])
    return np.unique((rows.astype(np.uint64) << np.uint64(48)) | (hashes >> np.uint64(16)))


def _sketches(words: Words, rows: int) -> np.ndarray:
    """For each text the lowest shingle in each of 128 ranges of hashes, as uint32; 0 where there is none."""
    values = _shingles(words)
    ranges = values >> np.uint64(41)
    lowest = np.ones(len(values), bool)
    lowest[1:] = ranges[1:] != ranges[:-1]
    out = np.zeros(rows * _BINS, np.uint32)
    out[ranges[lowest].astype(np.int64)] = np.maximum((values[lowest] >> np.uint64(9)).astype(np.uint32), 1)
    return out.reshape(rows, _BINS)


def _sampled(sketches: np.ndarray, path: np.ndarray) -> np.ndarray:
    """The bucket below its ``path`` that each set goes to: its token with the lowest seeded hash."""
    tokens = (np.arange(_BINS, dtype=np.uint64) << np.uint64(32)) | sketches
    drawn = mix(mix(tokens) ^ mix(path.reshape(-1, 1) + np.uint64(1)))
    drawn[sketches == 0] = _NONE
    return drawn.min(axis=1)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint32).reshape(-1, _BINS)


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table.column(name).chunks) if table.num_rows else pa.array([], table.schema.field(name).type)


def _alike(sketches: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity of sketches."""
    some = (sketches | other) > 0
    return ((sketches == other) & some).sum(axis=-1) / np.maximum(some.sum(axis=-1), 1)


def _forest(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the same of ``n`` rows as all links; ``near`` tells which of some rows a row is linked to."""
    found: list[tuple[int, int]] = []
    left, ahead = np.arange(n), []
    while len(left):
        if ahead:
            row = ahead.pop()
        else:
            row, left = int(left[0]), left[1:]
        linked = near(row, left)
        if linked.any():
            reached = left[linked].tolist()
            found += [(other, row) for other in reached]
            ahead += reached
            left = left[~linked]
    return found


def _sketch_links(matrix: np.ndarray) -> list[tuple[int, int]]:
    """Links that join all rows with similar sketches."""

    def near(row: int, others: np.ndarray) -> np.ndarray:
        gapless = len(others) and others[-1] - others[0] + 1 == len(others)
        return _alike(matrix[others[0] : others[-1] + 1] if gapless else matrix[others], matrix[row]) >= _CANDIDATE

    return _forest(len(matrix), near)


def _similar(words: Words) -> np.ndarray:
    """For each pair of texts whether their whole shingle sets reach the similarity."""
    n, values = len(words.first) - 1, _shingles(words)
    row, shingle = (values >> np.uint64(48)).astype(np.int64), values << np.uint64(16)
    size = np.bincount(row, minlength=n)
    order = np.argsort(shingle, kind="stable")
    row, shingle = row[order], shingle[order]
    holders = np.diff(np.flatnonzero(np.concatenate([[True], shingle[1:] != shingle[:-1], [True]]))) if len(row) else np.zeros(0, np.int64)
    many = np.repeat(holders > SMALL_BUCKET, holders)
    common = np.zeros((n, n), np.float32)
    few, own = row[~many], shingle[~many]
    for apart in range(1, min(n, SMALL_BUCKET)):
        at = np.flatnonzero(own[apart:] == own[:-apart])
        if not len(at):
            break
        np.add.at(common.reshape(-1), few[at] * n + few[at + apart], 1)
    common += common.T
    often, number = row[many], np.repeat(np.cumsum(holders > SMALL_BUCKET) - 1, holders)[many]
    for lo in range(0, int(number[-1]) + 1 if len(number) else 0, 4096):
        a, b = np.searchsorted(number, [lo, lo + 4096])
        held = np.zeros((n, int(number[b - 1]) + 1 - lo), np.float32)
        held[often[a:b], number[a:b] - lo] = 1
        common += held @ held.T
    similar = common >= SIMILARITY * (size[:, None] + size - common)
    np.fill_diagonal(similar, False)
    return similar


def _likeness(words: Words) -> np.ndarray:
    """Jaccard similarity of the whole shingle set of each text to that of the first."""
    n, values = len(words.first) - 1, _shingles(words)
    row, shingle = (values >> np.uint64(48)).astype(np.int64), values << np.uint64(16)
    size = np.bincount(row, minlength=n)
    common = np.bincount(row[np.isin(shingle, shingle[: size[0]])], minlength=n)
    return common / (size + size[0] - common)


def _binary(rows: np.ndarray) -> pa.Array:
    return pa.array([r.tobytes() for r in np.ascontiguousarray(rows)], pa.binary())


def _whole(words: Words) -> np.ndarray:
    """A hash of all words of each text, in their order."""
    place = np.arange(len(words.hashes), dtype=np.uint64) - np.repeat(words.first[:-1], words.counts).astype(np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes + mix(place)), dtype=np.uint64)])
    return mix(sums[words.first[1:]] - sums[words.first[:-1]]).view(np.int64)


def sketched(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``id``, ``words`` (a hash of all words; null if there are none), ``n_words`` and ``sketch`` of each row."""
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            words = words_of(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(_whole(words), mask=words.counts == 0), pa.array(words.counts), _binary(_sketches(words, batch.num_rows))],
                ["id", "words", "n_words", "sketch"],
            )

    return texts.mapInArrow(sketch, f"id {texts.schema[0].dataType.simpleString()}, words long, n_words long, sketch binary")


def _buckets(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.Table]:
    """Each bucket of rows sorted by bucket; one may go on in the next batch. ``column`` is the large one."""
    rest: list[pa.Table] = []
    for batch in pieces(batches, column):
        table, bucket = pa.Table.from_batches([batch]), batch.column("bucket").to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
        if rest and rest[0].column("bucket")[0].as_py() != bucket[0]:
            yield pa.concat_tables(rest).combine_chunks()
            rest = []
        for lo, hi in zip(edges, edges[1:]):
            rest.append(table.slice(lo, hi - lo))
            if hi < len(bucket):
                yield pa.concat_tables(rest).combine_chunks()
                rest = []
    if rest:
        yield pa.concat_tables(rest).combine_chunks()


def _sketch_likeness(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    matrix = _matrix(table.column("sketch"))
    return table, _alike(matrix, matrix[0])


def _meant(table: pa.Table) -> pa.Table:
    """Each text once: rows with equal keys may hold other texts than the one meant, or the same again."""
    table = table.filter(pa.array(_whole(words_of(_column(table, "text"))) == table.column("words").to_numpy()))
    ids = _column(table, "id")
    if len(ids) < 2:
        return table
    again = pc.equal(ids[1:], ids[:-1]).to_numpy(zero_copy_only=False)
    return table.filter(pa.array(np.concatenate([[True], ~again])))


def _text_likeness(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    table = _meant(table)
    return table, _likeness(words_of(_column(table, "text")))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join the similar sketches inside each bucket."""
    for table in _buckets(batches, "sketch"):
        found = _sketch_links(_matrix(table.column("sketch"))) if table.num_rows > 1 else []
        if found:
            a, b = np.array(found, np.int64).T
            ids = _column(table, "id")
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a)), ids.take(pa.array(b))], ["a", "b"])


def _beside_first(rows: DataFrame, parts: Column, large: str, kept: list[str], likeness: Callable[[pa.Table], tuple[pa.Table, np.ndarray]]) -> DataFrame:
    """The columns ``kept`` of each ``bucket`` with the ``likeness`` of its rows to its ``first``.

    Every part of a bucket gets a copy of the first row, so the work grows with the rows.
    """
    part = F.when(F.col("id") == F.col("first"), F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(F.array(F.pmod(F.xxhash64("id"), parts)))
    dealt = rows.withColumn("part", F.explode(part)).withColumn("whole", F.col("bucket")).withColumn("bucket", F.xxhash64("bucket", "part"))
    schema = dealt.select("whole", *kept).schema.add("likeness", "double")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buckets(batches, large):
            table, found = likeness(table)
            copied = int(table.column("part")[0].as_py() > 0)
            yield from table.select(["whole", *kept]).append_column("likeness", pa.array(found)).slice(copied).to_batches()

    return dealt.repartition("bucket").sortWithinPartitions("bucket", "id").mapInArrow(compare, schema).withColumnRenamed("whole", "bucket")


def _in_parts(rows: DataFrame) -> DataFrame:
    """Deals each bucket into parts, with a bucket of its own for every part and, ``across``, every two of them.

    Its ``near`` rows form ``nears`` parts, numbered below 0, that meet none but the ``fars`` parts of the others.
    """
    zero, mixed = F.lit(0).cast("long"), F.xxhash64("id")
    part = F.when(F.col("near"), -1 - F.pmod(mixed, F.greatest("nears", F.lit(1)))).otherwise(F.pmod(mixed, F.col("fars")))
    others = F.sequence(F.when(F.col("near"), zero).otherwise(-F.col("nears")), F.col("fars") - 1)
    dealt = rows.withColumn("part", part).withColumn("other", F.explode(others))
    return dealt.withColumn("bucket", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))).withColumn("across", F.expr("part <> other")).drop("other")


def _candidates(sets: DataFrame, runs: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ids that join all texts whose sketches are similar.

    A pair at the threshold misses a draw with a chance of 1 - SIMILARITY. Every split takes one draw
    more than the one before, so all splits together miss little more than the first.
    """
    id_type = sets.schema["id"].dataType.simpleString()

    def split(rows: DataFrame, draws: int) -> DataFrame:
        """Each set in its buckets below ``bucket``, one for each draw; ``above`` is the size of that one."""

        def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    sketches, path = _matrix(batch.column("sketch")), batch.column("bucket").to_numpy().view(np.uint64)
                    for number in range(draws):
                        below = pa.array(_sampled(sketches, path + np.uint64(number)).view(np.int64))
                        yield pa.RecordBatch.from_arrays([batch.column("id"), below, batch.column("size")], ["id", "bucket", "above"])

        return rows.select("id", "sketch", "bucket", "size").mapInArrow(draw, f"id {id_type}, bucket long, above long")

    found, draws = None, runs
    members = split(sets.select("id", "sketch", F.lit(0).cast("long").alias("bucket"), F.lit(2**62).alias("size")), runs)
    while True:
        sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"), F.max("above").alias("above"), F.min("id").alias("first")).where("size > 1")
        shared = checkpointed(members.select("id", "bucket").join(sizes, "bucket").join(sets.select("id", "sketch"), "id"))
        crowded = F.col("size") > CROWDED_BUCKET
        parting = crowded & (F.col("size") <= F.col("above") * SHRINKS)
        whole = shared.where(~crowded).select("id", "bucket", "sketch")
        joined = None
        if not shared.where(crowded).isEmpty():
            beside = _beside_first(shared.where(crowded & ~parting), F.ceil(F.col("size") / CROWDED_BUCKET), "sketch", ["id", "first", "sketch"], _sketch_likeness)
            beside = checkpointed(beside.withColumn("near", F.col("likeness") >= _CANDIDATE))
            joined = beside.where("near and id <> first").select(F.col("id").alias("a"), F.col("first").alias("b"))
            parts = [F.ceil(2 * F.count_if(side) / CROWDED_BUCKET).alias(name) for name, side in (("nears", F.col("near")), ("fars", ~F.col("near")))]
            dealt = _in_parts(beside.join(beside.groupBy("bucket").agg(*parts).where("fars > 0"), "bucket"))
            whole = whole.union(dealt.where("across").select("id", "bucket", "sketch"))
        pairs = whole.repartition("bucket").sortWithinPartitions("bucket", "id").mapInArrow(_compare, f"a {id_type}, b {id_type}")
        pairs = pairs if joined is None else pairs.union(joined)
        found = pairs if found is None else found.union(pairs)
        large = shared.where(parting)
        if large.isEmpty():
            return found.distinct()
        draws += 1
        members = split(large, draws)


def _links(groups: DataFrame, docs: DataFrame, key: str, text: str) -> DataFrame:
    """Links between the texts of each group ``bucket`` of ``id``, ``words``, ``n_words`` by their whole shingle sets.

    Gives ``a``, the number ``n_links`` of its links and one of them, ``b``, or null; these join what all
    links join. A text of a large group has a row for each part that it is compared with, and one for
    its links to all texts close to the group's first, if it is one of them.
    """

    def parts(side: Column) -> Column:
        return F.ceil(F.greatest(F.sum(F.when(side, F.col("n_words")).otherwise(0)) / PART_WORDS, F.count_if(side) / PART_TEXTS))

    groups = groups.join(groups.groupBy("bucket").agg(parts(F.lit(True)).alias("parts"), F.min("id").alias("first")), "bucket")
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    dealt = groups.where("parts = 1").selectExpr("id", "words", "bucket", "false AS near", "0L AS nears", "1L AS fars")
    close, large = None, groups.where("parts > 1")
    if not large.isEmpty():
        beside = _beside_first(texts.join(large, "id"), F.col("parts"), "text", ["id", "first", "words", "n_words"], _text_likeness)
        beside = checkpointed(beside.withColumn("near", F.col("likeness") >= CLOSE))
        near = F.col("near")
        beside = beside.join(beside.groupBy("bucket").agg(parts(near).alias("nears"), parts(~near).alias("fars"), F.count_if(near).alias("n_near")), "bucket")
        close = beside.where("near").select(F.col("id").alias("a"), (F.col("n_near") - 1).alias("n_links"), F.expr("nullif(first, id)").alias("b"))
        nears = F.when(F.col("likeness") >= REMOTE, F.col("nears")).otherwise(0).alias("nears")
        dealt = dealt.union(beside.where("fars > 0").select("id", "words", "bucket", "near", nears, "fars"))
    texts = texts.join(_in_parts(dealt), "id")
    id_type = groups.schema["id"].dataType.simpleString()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _buckets(batches, "text"):
            table = _meant(table)
            ids, part = _column(table, "id"), table.column("part").to_numpy()
            if len(ids) > 1:
                similar = _similar(words_of(_column(table, "text")))
                if table.column("across")[0].as_py():  # each part has a bucket for itself as well
                    similar &= part[:, None] != part
                found = _forest(len(ids), lambda row, others: similar[row, others])
                b = np.full(len(ids), -1)
                for one, other in found:
                    b[one] = other
                yield pa.RecordBatch.from_arrays([ids, pa.array(similar.sum(axis=1)), ids.take(pa.array(b, mask=b < 0))], ["a", "n_links", "b"])

    links = texts.repartition("bucket").sortWithinPartitions("bucket", "id").mapInArrow(compare, f"a {id_type}, n_links long, b {id_type}")
    return links if close is None else links.union(close)


def _classes(docs: DataFrame, recall: float, key: str, text: str) -> DataFrame:
    """What ``near_duplicates`` returns, for keys that don't repeat with other texts."""
    runs = math.ceil(math.log(1 - recall) / math.log(1 - SIMILARITY))
    sketches = checkpointed(sketched(docs, key, text))
    known = sketches.where("words is not null and id is not null")
    sets = known.groupBy("words").agg(F.min(F.struct("id", "n_words", "sketch")).alias("first"), F.count(F.lit(1)).alias("n_copies"))
    sets = checkpointed(sets.select("words", "n_copies", "first.*"))
    groups = components(_candidates(sets, runs)).select(F.col("node").alias("id"), F.col("root").alias("bucket"))
    groups = groups.join(sets.select("id", "words", "n_words"), "id")
    links = checkpointed(_links(groups, docs, key, text))
    degree = links.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("n_links"))
    classes = sets.join(components(links.where("b is not null").select("a", "b")).join(degree, "node"), F.col("id") == F.col("node"), "left").select(
        "words", "n_copies", F.coalesce("root", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    return sketches.select("id", "words").join(classes, "words", "left").select(
        F.col("id").alias(key), F.coalesce("class_id", "id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies")
    )


def near_duplicates(docs: DataFrame, recall: float = RECALL, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: the key, ``class_id``, ``n_links`` and ``n_copies``.

    Texts with a Jaccard similarity of SIMILARITY or more between their sets of SHINGLE-word runs
    belong to one class, and so do texts that are linked through others; ``class_id`` is its lowest
    key. ``n_copies`` counts the rows with the same words, ``n_links`` the other
    texts with that similarity, exact copies as one. A text of fewer words is one shingle; one without
    words, or null, is a class of its own. Rows with one key and different texts are compared like any
    others.
    """
    docs, repeated = with_own_keys(docs, key, text)
    found = _classes(docs, recall, "__id", text)
    own = key_of if repeated else lambda c: c
    return found.select(own(F.col("__id")).alias(key), own(F.col("class_id")).alias("class_id"), "n_links", "n_copies")


def without_near_duplicates(docs: DataFrame, recall: float = RECALL, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with the lowest key of their class; rows with a null key stay.

    Of rows with equal keys and texts one stays.
    """
    columns = [F.col(f"`{c}`") for c in docs.columns]
    docs, repeated = with_own_keys(docs, key, text)
    classes = _classes(docs, recall, "__id", text)
    kept = docs.join(classes.where("class_id < __id").select("__id"), "__id", "left_anti")
    return (kept.dropDuplicates(["__id", text]) if repeated else kept).select(columns)
