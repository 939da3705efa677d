"""NumPy kernels that Spark calls on Arrow data inside grouped and mapped Arrow functions.

Spark decides which rows meet in one call (a bucket of entities or of slices of hot
entities, or the partial sums of one hot entity); these helpers only do the dense
arithmetic for the rows they are handed:

* per entity, the normal equations ``G = sum x x'``, ``b = sum r x`` and ``sum r^2``;
* the ridge solve ``(G + reg I) p = b`` for many entities at once (batched LAPACK);
* the entity's squared error after the solve, either from its rows or, when only the
  sums are at hand, as ``sum r^2 - 2 p'b + p'G p``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Upper bound on the bytes of Gram matrices held at once while solving a group.
_GRAM_BYTES = 64 * 1024 * 1024
# Rating rows that are dealt into lists together.
_PACKED_ROWS = 1_000_000


def vectors(column: pa.ChunkedArray | pa.Array, rank: int) -> np.ndarray:
    """A list<double> Arrow column of equal-length vectors as an (n, rank) float64 matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks else pa.array([], pa.list_(pa.float64()))
    values = column.flatten().to_numpy(zero_copy_only=False)
    n = len(column)
    if values.size != n * rank:
        raise ValueError(f"expected {rank} components per vector, got {values.size} values for {n} rows")
    return values.astype(np.float64, copy=False).reshape(n, rank)


def list_column(matrix: np.ndarray) -> pa.ListArray:
    """An (n, w) float64 matrix as a list<double> Arrow column."""
    n, w = matrix.shape
    offsets = pa.array(np.arange(0, (n + 1) * w, w, dtype=np.int32) if n else np.zeros(1, np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(matrix).reshape(-1)))


def _numpy(column) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks else pa.array([], column.type)
    return column.to_numpy(zero_copy_only=False)


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rating rows (bucket, key, other, rating) as one row per bucket with three lists, for up to a million
    rows at a time; so later steps move a few long lists in place of many short rows."""
    def pack(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        order = np.lexsort((_numpy(table.column("key")), _numpy(table.column("bucket"))))
        table = table.take(pa.array(order)).combine_chunks()
        buckets = _numpy(table.column("bucket"))
        starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
        offsets = pa.array(np.r_[starts, len(buckets)], pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, table.column(name).combine_chunks()) for name in table.column_names[1:]]
        return pa.RecordBatch.from_arrays([pa.array(buckets[starts], pa.int32()), *lists], table.column_names)

    held, size = [], 0
    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            size += batch.num_rows
        if size >= _PACKED_ROWS:
            yield pack(held)
            held, size = [], 0
    if held:
        yield pack(held)


def _segments(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stable sort order and the [start, end) bounds of equal-key runs."""
    order = np.argsort(keys, kind="stable")
    sorted_keys = keys[order]
    if len(sorted_keys) == 0:
        empty = np.zeros(0, np.int64)
        return order, empty, empty
    starts = np.flatnonzero(np.r_[True, sorted_keys[1:] != sorted_keys[:-1]])
    ends = np.r_[starts[1:], len(sorted_keys)]
    return order, starts, ends


def _chunks(n_keys: int, rank: int) -> Iterator[tuple[int, int]]:
    step = max(1, _GRAM_BYTES // max(1, rank * rank * 8))
    for lo in range(0, n_keys, step):
        yield lo, min(n_keys, lo + step)


def ridge_solve(gram: np.ndarray, rhs: np.ndarray, reg: float) -> np.ndarray:
    """Solve ``(G + reg I) x = b`` for a stack of systems; reg is added once, unscaled."""
    rank = gram.shape[-1]
    system = gram + reg * np.eye(rank)
    return np.linalg.solve(system, rhs[..., None])[..., 0]


def solve_rows(keys: np.ndarray, ratings: np.ndarray, at: np.ndarray, x: np.ndarray, reg: float,
               with_sse: bool) -> pa.Table:
    """One ridge regression per distinct key over its rows; returns the factor columns. The vector of
    row i is ``x[at[i]]``; only those of one key are gathered at a time."""
    rank = x.shape[1]
    order, starts, ends = _segments(keys)
    keys, ratings, at = keys[order], ratings[order], at[order]
    out_keys, out_n, out_f, out_norm, out_sse = [], [], [], [], []
    for lo, hi in _chunks(len(starts), rank):
        s, e = starts[lo:hi], ends[lo:hi]
        gram = np.empty((hi - lo, rank, rank))
        rhs = np.empty((hi - lo, rank))
        for i, (a, b) in enumerate(zip(s, e)):
            block = x.take(at[a:b], axis=0)
            gram[i] = block.T @ block
            rhs[i] = ratings[a:b] @ block
        feats = ridge_solve(gram, rhs, reg)
        out_keys.append(keys[s])
        out_n.append(e - s)
        out_f.append(feats)
        out_norm.append(np.einsum("ij,ij->i", feats, feats))
        if with_sse:
            resid = [ratings[a:b] - x.take(at[a:b], axis=0) @ f for a, b, f in zip(s, e, feats)]
            out_sse.append(np.array([r @ r for r in resid]))
    return _factor_table(out_keys, out_n, out_f, out_norm, out_sse if with_sse else None, rank)


def _factor_table(keys, n, feats, norms, sses, rank) -> pa.Table:
    if keys:
        keys_a = np.concatenate(keys)
        n_a = np.concatenate(n).astype(np.int64)
        f_a = np.concatenate(feats)
        norm_a = np.concatenate(norms)
        sse_a = np.concatenate(sses) if sses is not None else None
    else:
        keys_a = np.zeros(0, np.int64)
        n_a = np.zeros(0, np.int64)
        f_a = np.zeros((0, rank))
        norm_a = np.zeros(0)
        sse_a = np.zeros(0) if sses is not None else None
    sse_col = pa.array(sse_a, pa.float64()) if sse_a is not None else pa.nulls(len(keys_a), pa.float64())
    return pa.table({
        "key": pa.array(keys_a, pa.int64()),
        "n_rows": pa.array(n_a, pa.int64()),
        "features": list_column(f_a),
        "sq_norm": pa.array(norm_a, pa.float64()),
        "sse": sse_col,
    })


def equation_rows(keys: np.ndarray, ratings: np.ndarray, at: np.ndarray, x: np.ndarray) -> pa.Table:
    """Per distinct key: n_rows, gram (row-major), rhs and the sum of squared ratings, with the vectors ``x[at]``."""
    rank = x.shape[1]
    order, starts, ends = _segments(keys)
    keys, ratings, at = keys[order], ratings[order], at[order]
    m = len(starts)
    gram = np.empty((m, rank * rank))
    rhs = np.empty((m, rank))
    for i, (a, b) in enumerate(zip(starts, ends)):
        block = x.take(at[a:b], axis=0)
        gram[i] = (block.T @ block).reshape(-1)
        rhs[i] = ratings[a:b] @ block
    rr = np.add.reduceat(ratings * ratings, starts) if m else np.zeros(0)
    return pa.table({
        "key": pa.array(keys[starts] if m else np.zeros(0, np.int64), pa.int64()),
        "n_rows": pa.array((ends - starts).astype(np.int64), pa.int64()),
        "gram": list_column(gram),
        "rhs": list_column(rhs),
        "sum_sq_rating": pa.array(rr, pa.float64()),
    })


def merge_equations(table: pa.Table, rank: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Add up partial normal equations per key: keys, n, gram (m,k,k), rhs (m,k), sum r^2."""
    keys = _numpy(table.column("key")).astype(np.int64)
    n = _numpy(table.column("n_rows")).astype(np.int64)
    gram = vectors(table.column("gram"), rank * rank)
    rhs = vectors(table.column("rhs"), rank)
    rr = _numpy(table.column("sum_sq_rating")).astype(np.float64)
    order, starts, ends = _segments(keys)
    if not len(starts):
        return (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, rank, rank)),
                np.zeros((0, rank)), np.zeros(0))
    keys, n, gram, rhs, rr = keys[order], n[order], gram[order], rhs[order], rr[order]
    return (keys[starts], np.add.reduceat(n, starts), np.add.reduceat(gram, starts, axis=0).reshape(-1, rank, rank),
            np.add.reduceat(rhs, starts, axis=0), np.add.reduceat(rr, starts))


def solve_equations(keys, n, gram, rhs, rr, reg: float, with_sse: bool) -> pa.Table:
    """Solve merged normal equations; the squared error comes from the sums alone."""
    rank = gram.shape[-1] if gram.ndim == 3 else 0
    feats = ridge_solve(gram, rhs, reg) if len(keys) else np.zeros((0, rank))
    norms = np.einsum("ij,ij->i", feats, feats)
    sses = None
    if with_sse:
        sses = [rr - 2.0 * np.einsum("ij,ij->i", feats, rhs) + np.einsum("ij,ijk,ik->i", feats, gram, feats)]
    return _factor_table([keys], [n], [feats], [norms], sses, rank)


def fixed_vectors(table: pa.Table, id_column: str, rank: int) -> tuple[np.ndarray, np.ndarray]:
    """The fixed side of a half-step as plain arrays: sorted ids and their vectors.

    Plain NumPy arrays (not an object of this package) so that tasks can load the
    broadcast without importing anything but NumPy.
    """
    ids = _numpy(table.column(id_column)).astype(np.int64)
    x = vectors(table.column("features"), rank)
    order = np.argsort(ids, kind="stable")
    return ids[order], np.ascontiguousarray(x[order])


def _flat(column: pa.ChunkedArray) -> np.ndarray:
    """The values of a column, or of the lists in it."""
    return _numpy(column.combine_chunks().flatten() if pa.types.is_list(column.type) else column)


def _rows_with_vectors(table, fixed: tuple[np.ndarray, np.ndarray]):
    """Key, rating and place of the fixed vector of each row that has one."""
    ids, _ = fixed
    keys = _flat(table.column("key")).astype(np.int64)
    others = _flat(table.column("other")).astype(np.int64)
    ratings = _flat(table.column("rating")).astype(np.float64)
    if not len(ids):
        return keys[:0], ratings[:0], np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(ids, others), len(ids) - 1)
    found = ids[at] == others
    return keys[found], ratings[found], at[found]


def grouped_lookup(shared, *, mode: str, rank: int, reg: float, with_sse: bool):
    """For one bucket of rows (key, other, rating), or of lists of them, with the fixed vectors broadcast."""
    def run(table: pa.Table) -> pa.Table:
        fixed = shared.value
        keys, ratings, at = _rows_with_vectors(table, fixed)
        if mode == "solve":
            return solve_rows(keys, ratings, at, fixed[1], reg, with_sse)
        return equation_rows(keys, ratings, at, fixed[1])
    return run


# Entry points handed to Spark's Arrow functions. Each factory returns a closure with
# Arrow type hints; like the rest of this module they need only NumPy and PyArrow.

def summed(*, mode: str, rank: int, reg: float, with_sse: bool):
    """For one share of the entities: add each fixed vector to the normal equations of those that need it.

    A row is a vector (features) with its entities (keys) and their ratings. Vectors are dropped
    once they are added; what stays is the upper half of each entity's Gram matrix.
    """
    row, column = np.triu_indices(rank)
    upper, lower = row * rank + column, column * rank + row

    def add(sums: dict, held: list[pa.RecordBatch]) -> None:
        table = pa.Table.from_batches(held).combine_chunks()
        x = vectors(table.column("features"), rank)
        lists = table.column("keys").combine_chunks()
        of = np.repeat(np.arange(len(x)), np.diff(lists.offsets.to_numpy()))
        keys = lists.flatten().to_numpy()
        ratings = table.column("ratings").combine_chunks().flatten().to_numpy().astype(np.float64)
        order, starts, ends = _segments(keys)
        for a, b in zip(starts, ends):
            rows = order[a:b]
            block, r = x[of[rows]], ratings[rows]
            gram, rhs = (block.T @ block).reshape(-1)[upper], r @ block
            total = sums.setdefault(int(keys[rows[0]]), [0, 0.0, 0.0, 0.0])
            total[0] += len(rows)
            total[1] += gram
            total[2] += rhs
            total[3] += float(r @ r)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += batch.nbytes
            if size >= _GRAM_BYTES:
                add(sums, held)
                held, size = [], 0
        if held:
            add(sums, held)
        entities = list(sums)
        for lo, hi in _chunks(len(entities), rank):
            part = [sums.pop(k) for k in entities[lo:hi]]
            gram = np.empty((len(part), rank * rank))
            gram[:, upper] = gram[:, lower] = np.stack([v[1] for v in part])
            yield from _finished(mode, np.array(entities[lo:hi], np.int64), np.array([v[0] for v in part], np.int64),
                                 gram.reshape(-1, rank, rank), np.stack([v[2] for v in part]),
                                 np.array([v[3] for v in part]), reg, with_sse)
    return run


def _finished(mode: str, keys, n, gram, rhs, rr, reg: float, with_sse: bool) -> list[pa.RecordBatch]:
    """Complete normal equations as rows of the factor table or, unsolved, of the equations."""
    if mode == "solve":
        return solve_equations(keys, n, gram, rhs, rr, reg, with_sse).to_batches()
    return pa.table({
        "key": pa.array(keys, pa.int64()),
        "n_rows": pa.array(n, pa.int64()),
        "gram": list_column(gram.reshape(len(keys), -1)),
        "rhs": list_column(rhs),
        "sum_sq_rating": pa.array(rr, pa.float64()),
    }).to_batches()


def merged(*, mode: str, rank: int, reg: float, with_sse: bool):
    """Add up the partials of one hot entity as they stream in, then solve or emit.

    Memory stays at one entity's equations however many partials there are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            keys, n, gram, rhs, rr = merge_equations(pa.Table.from_batches([batch]), rank)
            part = {int(k): [int(a), g, b, float(c)] for k, a, g, b, c in zip(keys, n, gram, rhs, rr)}
            if total is None:
                total = part
            else:
                for k, v in part.items():
                    if k in total:
                        cur = total[k]
                        cur[0] += v[0]
                        cur[1] = cur[1] + v[1]
                        cur[2] = cur[2] + v[2]
                        cur[3] += v[3]
                    else:
                        total[k] = v
        if not total:
            return
        keys = np.fromiter(total.keys(), np.int64, len(total))
        vals = list(total.values())
        n = np.array([v[0] for v in vals], np.int64)
        gram = np.stack([v[1] for v in vals])
        rhs = np.stack([v[2] for v in vals])
        rr = np.array([v[3] for v in vals])
        yield from _finished(mode, keys, n, gram, rhs, rr, reg, with_sse)
    return run
