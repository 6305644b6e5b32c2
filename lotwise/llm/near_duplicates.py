"""Near-duplicate groups by n-gram Jaccard similarity, as a blocked sparse matrix product.

Documents are rows and word n-grams (shingles) are columns of a 0/1 matrix; the product of the matrix with itself
holds every overlap count. Bounds on the set sizes keep the product small without losing a link:

1. Texts with equal shingle sets are one row. A column that only one row has adds to no overlap, and a row that shares
   fewer than ``similarity`` of its shingles with any other row can have no link, so both go.
2. Two linked rows share one of their rarest shingles: as many as the rest could miss and still reach the bound. Rows
   are brought together only through those.
3. Each such set of rows is multiplied in blocks of bounded size. A block emits a spanning forest of its links, not
   all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.components import connected_components
from lotwise.llm.packing import unpacked
from lotwise.llm.tables import map_batches, stored
from lotwise.llm.words import find_words, mixed, shingle_hashes, text_slices, word_hashes

BUCKET_BYTES = 16 << 20  # text whose shingles meet in one task
COUNTED_PARTS = 2  # in which that task counts them, to save memory
BLOCK_ROWS = 1_000
BLOCK_ENTRIES = 400_000
_CODE_BITS = 48
_CODE = np.uint64((1 << _CODE_BITS) - 1)
_MOST_COMMON = (1 << 15) - 1


def _sets(batch_slices: Iterator, width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: its rows, the (row, shingle) entries, and for each row its set's size and identity."""
    for batch, data, offsets in batch_slices:
        words = find_words(data, offsets)
        row, shingle, _ = shingle_hashes(word_hashes(data, words), words, width)
        size = np.bincount(row, minlength=batch.num_rows)
        sums = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingle + np.uint64(7)), dtype=np.uint64)])
        end = np.cumsum(size)
        identity = mixed(sums[end] - sums[end - size] + size.astype(np.uint64)).view(np.int64)
        yield batch, row, shingle, size, identity


def shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id`` (equal for equal shingle sets) of every document."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, _, size, identity in _sets(text_slices(batches), width):
            yield pa.record_batch([batch.column("doc_id"), pa.array(size.astype(np.int64)), pa.array(identity)],
                                  names=["doc_id", "n_shingles", "set_id"])

    return documents.select("doc_id", "text").transform(map_batches, rows, "doc_id bigint, n_shingles bigint, set_id bigint")


def shared_shingles(documents: DataFrame, width: int) -> DataFrame:
    """``set_id`` and ``codes``: the shingles that each set shares with another one, the rarest first.

    A code holds the number of sets that have the shingle above the bits of its hash, so all rows sort alike. Entries
    travel packed, a row for each pair of tasks: first to the task that counts their shingle, then to that of their set.
    """
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(text_bytes // BUCKET_BYTES) + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, row, shingle, _, identity in _sets(text_slices(batches), width):
            _, first = np.unique(identity, return_index=True)
            one = np.zeros(len(identity), dtype=bool)
            one[first] = True
            row, shingle = row[one[row]], shingle[one[row]]
            bucket = (shingle >> np.uint64(32)) % np.uint64(buckets)
            order = np.argsort(bucket.astype(np.uint16), kind="stable") if buckets < 1 << 16 else np.argsort(bucket, kind="stable")
            row, shingle, bucket = row[order], shingle[order], bucket[order]
            edges = np.flatnonzero(np.diff(bucket, prepend=np.uint64(1 << 63), append=np.uint64(1 << 63)))
            out: dict[str, list] = {"bucket": [], "sets": [], "sizes": [], "low": [], "high": []}
            for begin, end in zip(edges[:-1], edges[1:]):
                of, size = np.unique(row[begin:end], return_counts=True)
                out["bucket"].append(int(bucket[begin]))
                out["sets"].append(identity[of].tobytes())
                out["sizes"].append(size.astype(np.uint32).tobytes())
                out["low"].append(shingle[begin:end].astype(np.uint32).tobytes())
                out["high"].append((shingle[begin:end] >> np.uint64(32)).astype(np.uint16).tobytes())
            yield pa.record_batch([pa.array(out["bucket"], pa.int64()), *(pa.array(out[k], pa.binary()) for k in ("sets", "sizes", "low", "high"))],
                                  names=list(out))

    def shared(of: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((of, code))
        of, code = of[order], code[order]
        new = np.ones(len(of), dtype=bool)
        new[1:] = (of[1:] != of[:-1]) | (code[1:] != code[:-1])
        of, code = of[new], code[new]
        _, which, having = np.unique(code, return_inverse=True, return_counts=True)
        having = having[which]
        of, code, having = (x[having > 1] for x in (of, code, having))
        return of, code | np.minimum(having, _MOST_COMMON).astype(np.uint64) << np.uint64(_CODE_BITS)

    def count(table: pa.Table) -> pa.Table:
        of = np.repeat(unpacked(table, "sets", np.int64), unpacked(table, "sizes", np.uint32))
        code = unpacked(table, "high", np.uint16).astype(np.uint64) << np.uint64(32) | unpacked(table, "low", np.uint32)
        part = (code % np.uint64(COUNTED_PARTS)).astype(np.uint8)
        found = []
        for k in range(COUNTED_PARTS):
            here = part == k
            found.append(shared(of[here], code[here]))
        of, code = (np.concatenate(x) for x in zip(*found))
        part = mixed(of.view(np.uint64)) % np.uint64(buckets)
        order = np.lexsort((of, part))
        of, code, part = of[order], code[order], part[order]
        out: dict[str, list] = {"part": [], "sets": [], "sizes": [], "codes": []}
        edges = np.flatnonzero(np.diff(part, prepend=np.uint64(1 << 63), append=np.uint64(1 << 63)))
        for begin, end in zip(edges[:-1], edges[1:]):
            sets, size = np.unique(of[begin:end], return_counts=True)
            out["part"].append(int(part[begin]))
            out["sets"].append(sets.tobytes())
            out["sizes"].append(size.astype(np.uint32).tobytes())
            out["codes"].append(code[begin:end].tobytes())
        return pa.table({"part": pa.array(out["part"], pa.int64()), **{k: pa.array(out[k], pa.binary()) for k in ("sets", "sizes", "codes")}})

    def gather(table: pa.Table) -> pa.Table:
        of = np.repeat(unpacked(table, "sets", np.int64), unpacked(table, "sizes", np.uint32))
        code = unpacked(table, "codes", np.int64)
        order = np.lexsort((code, of))
        sets, sizes = np.unique(of, return_counts=True)
        codes = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(code[order]))
        return pa.table({"set_id": pa.array(sets, pa.int64()), "codes": codes})

    return (documents.select("text").transform(map_batches, deal, "bucket bigint, sets binary, sizes binary, low binary, high binary")
            .groupBy("bucket").applyInArrow(count, "part bigint, sets binary, sizes binary, codes binary")
            .groupBy("part").applyInArrow(gather, "set_id bigint, codes array<bigint>"))


def _overlaps(row: np.ndarray, code: np.ndarray, rows: int) -> np.ndarray:
    """The product of a 0/1 matrix, given by its entries, with its transpose."""
    order = np.argsort(code, kind="stable")
    row, code = row[order], code[order]
    _, column, having = np.unique(code, return_inverse=True, return_counts=True)
    product = np.zeros((rows, rows), dtype=np.float32)
    dense = having > 24
    number = np.cumsum(dense) - 1
    in_dense = dense[column]
    for begin in range(0, int(dense.sum()), 2048):
        here = in_dense & (number[column] >= begin) & (number[column] < begin + 2048)
        part = np.zeros((rows, 2048), dtype=np.float32)
        part[row[here], number[column[here]] - begin] = 1
        product += part @ part.T
    row, column = row[~in_dense], column[~in_dense]
    flat = product.reshape(-1)
    for step in range(1, 24):
        same = np.flatnonzero(column[step:] == column[:-step])
        if not len(same):
            break
        a, b = row[same], row[same + step]
        for x, y in ((a, b), (b, a)):
            at, times = np.unique(x.astype(np.int64) * rows + y, return_counts=True)
            flat[at] += times
    return product


def _forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its component."""
    label = np.arange(len(linked))
    done = np.zeros(len(linked), dtype=bool)
    for root in range(len(linked)):
        if done[root]:
            continue
        done[root] = True
        front = np.array([root])
        while len(front):
            front = np.flatnonzero(linked[front].any(axis=0) & ~done)
            done[front] = True
            label[front] = root
    return label


def similar_sets(rows: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect exactly the sets joined by chains of similar pairs.

    ``rows`` has ``set_id``, ``n_shingles`` and ``codes``. A pair is similar if 100 times its overlap is at least
    ``percent`` times its union.
    """
    n, shared = F.col("n_shingles"), F.size("codes")
    least = F.ceil(n * percent / F.lit(100))
    rows = stored(rows.where(shared >= least))
    # Of a set's n shingles in order of rarity, any similar set has one of the first n - least + 1. Unshared ones lead.
    leading = (n - least + 1 - (n - shared)).cast("int")
    rare = rows.where(leading > 0).select("set_id", F.explode(F.slice("codes", F.lit(1), leading)).alias("code"))
    meets = rare.join(rare.groupBy("code").agg(F.min("set_id").alias("b")), "code").select(F.col("set_id").alias("a"), "b")
    groups = stored(connected_components(meets))
    members = rows.join(groups, rows.set_id == groups.node).drop("node")
    sizes = members.groupBy("component").agg(F.count("*").alias("rows"), F.sum(F.size("codes")).alias("entries"))
    blocks = F.greatest(F.ceil(F.col("rows") / BLOCK_ROWS), F.ceil(F.col("entries") / BLOCK_ENTRIES)).cast("int")
    sizes = stored(sizes.select("component", blocks.alias("blocks"), "rows", "entries"))
    small = sizes.where("blocks = 1").agg(F.sum("rows"), F.sum("entries")).first()
    bins = int(max((small[0] or 0) // (BLOCK_ROWS // 2), (small[1] or 0) // (BLOCK_ENTRIES // 2))) + 1
    # Small groups share a block; a large one is cut into blocks, and each pair of its blocks is a task.
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    tasks = members.join(sizes, "component").select("set_id", "n_shingles", "codes", "component", "blocks", block.alias("block"), other).select(
        "set_id", "n_shingles", "codes",
        F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(F.col("component")).alias("part"),
        F.when(F.col("blocks") == 1, -1).otherwise(F.least("block", "other")).alias("one"), F.greatest("block", "other").alias("two"))

    def multiply(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets, size = table.column("set_id").to_numpy(), table.column("n_shingles").to_numpy()
        lists = table.column("codes").chunk(0)
        code = lists.flatten().to_numpy()
        row = np.repeat(np.arange(len(sets)), np.diff(lists.offsets.to_numpy()))
        overlap = _overlaps(row, code, len(sets))
        linked = overlap.astype(np.int64) * (100 + percent) >= percent * (size[:, None] + size[None, :])
        np.fill_diagonal(linked, False)
        label = _forest(linked)
        away = label != np.arange(len(sets))
        return pa.table({"a": pa.array(sets[away], pa.int64()), "b": pa.array(sets[label[away]], pa.int64())})

    return tasks.groupBy("part", "one", "two").applyInArrow(multiply, "a bigint, b bigint")


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents`` (columns ``doc_id``, ``text``).

    A document's set holds its distinct ``width``-word shingles, letters A-Z in lower case; with fewer words, the whole
    word sequence is the only shingle. Two documents link if their sets' Jaccard similarity is at least ``percent``
    hundredths; ``component_id`` is the smallest ``doc_id`` reachable through links. Null, empty and blank texts have
    an empty set and stay alone. Repeated rows are kept and share their group. An empty table gives an empty result.
    """
    sets = stored(shingle_sets(documents, width))
    filled = sets.where("n_shingles > 0")
    classes = filled.groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"))
    codes = shared_shingles(documents, width)
    links = similar_sets(codes.join(classes.drop("first_id"), "set_id"), percent)
    groups = connected_components(links)
    classes = classes.join(groups, classes.set_id == groups.node, "left").select(
        "set_id", "first_id", F.coalesce("component", "set_id").alias("component"))
    lowest = classes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = classes.join(lowest, "component").select("set_id", "component_id")
    return (filled.join(found, "set_id").select("doc_id", "n_shingles", "component_id")
            .unionByName(sets.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))))
