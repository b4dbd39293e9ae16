"""Exact scoring of query vectors against a corpus, using matrix multiplication within tasks.

Both sides must have valid vectors in the ``embedding`` column. A query is only compared with corpus
rows that match it on the ``on`` columns. Searches select the top k within each task, so only a few
rows per query are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from forumscope.operators.keyed import top_k_per_key
from forumscope.operators.pairing import BLOCK_ROWS, JoinSide, match_groups
from forumscope.tasks import to_matrix

VECTOR_COLUMN = "embedding"
DEFAULT_TOP_K = 5
# Scores are rounded to this many decimals for ranking, so floating-point noise does not break ties.
SCORE_DECIMALS = 9

_SCORES_PER_BLOCK = 1 << 18


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row. Zero rows stay zero, so their cosine similarity is always 0."""
    # Scaling by a power of two is exact, and avoids overflow and underflow when squaring.
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    norms = np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
    return scaled / np.where(norms > 0, norms, 1)


def _top_k_per_row(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the column indices and values of each row's top ``k``. Ties go to the lowest index."""
    rows = np.arange(len(scores))
    columns, values = [], []
    for _ in range(min(k, scores.shape[1])):
        columns.append(scores.argmax(axis=1))
        values.append(scores[rows, columns[-1]])
        scores[rows, columns[-1]] = -np.inf
    return np.stack(columns, axis=1), np.stack(values, axis=1)


def _build_pair_batch(
    left: pa.RecordBatch, right: pa.RecordBatch, **scores: np.ndarray
) -> pa.RecordBatch:
    columns = {name: side[name] for side in (left, right) for name in side.schema.names}
    return pa.record_batch({**columns, **scores})


class _TopKKernel:
    """Kernel for :func:`find_nearest` that yields each query's top-k candidates per batch."""

    def __init__(self, questions: pa.RecordBatch, key: str, k: int, cosine: bool):
        self.ids = questions.select([key])
        self.k = k
        self.cosine = cosine
        self.questions = self._matrix(questions)
        # Pruning threshold: a row below the k-th best of an earlier batch cannot be in the top k.
        self.floor = np.full(len(questions), -np.inf)

    def _matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        matrix = to_matrix(batch[VECTOR_COLUMN])
        return normalise_rows(matrix) if self.cosine else matrix

    def __call__(self, corpus: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors = self._matrix(corpus)
        query_dim = self.questions.shape[1]
        corpus_dim = vectors.shape[1]
        if query_dim != corpus_dim:
            raise ValueError(
                f"The questions have {query_dim} dimensions, but the corpus has {corpus_dim}."
            )
        chunk_size = max(1, _SCORES_PER_BLOCK // len(vectors))
        chunks = []
        for start in range(0, len(self.questions), chunk_size):
            scores = self.questions[start : start + chunk_size] @ vectors.T
            columns, rounded_scores = _top_k_per_row(
                np.rint(scores * 10.0**SCORE_DECIMALS), self.k
            )
            chunks.append(
                (columns, rounded_scores, np.take_along_axis(scores, columns, axis=1))
            )
        columns, rounded_scores, scores = map(np.concatenate, zip(*chunks))
        if len(vectors) >= self.k:
            self.floor = np.maximum(self.floor, rounded_scores[:, -1])
        is_candidate = rounded_scores >= self.floor[:, None]
        yield _build_pair_batch(
            self.ids.take(np.nonzero(is_candidate)[0]),
            corpus.drop_columns([VECTOR_COLUMN]).take(columns[is_candidate]),
            score=scores[is_candidate] + 0.0,
        )


def _make_cell_top_k_kernel(
    questions: pa.RecordBatch, key: str, k: int, on: Sequence[str]
):
    """Build the :func:`find_nearest_in_cells` kernel, which scores each cell against the queries probing it."""
    queries, probed_cells = (
        normalise_rows(to_matrix(questions[VECTOR_COLUMN])),
        questions["cells"].flatten().to_numpy(),
    )
    cell_order = probed_cells.argsort(kind="stable")
    probed_cells, query_indices = (
        probed_cells[cell_order],
        pc.list_parent_indices(questions["cells"]).to_numpy()[cell_order],
    )

    def search(corpus: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        vectors = normalise_rows(to_matrix(corpus[VECTOR_COLUMN]))
        cells = corpus["cell"].to_numpy()
        top_scores = np.full((len(queries), k), -np.inf)
        top_rows = np.zeros((len(queries), k), np.int64)
        for cell in np.intersect1d(cells, probed_cells):
            cell_rows = np.flatnonzero(cells == cell)
            cell_queries = query_indices[
                slice(*np.searchsorted(probed_cells, [cell, cell + 1]))
            ]
            n_chunks = 1 + len(cell_queries) * len(cell_rows) // _SCORES_PER_BLOCK
            for chunk in np.array_split(cell_queries, n_chunks):
                scores = np.hstack(
                    [top_scores[chunk], queries[chunk] @ vectors[cell_rows].T]
                )
                columns, top_scores[chunk] = _top_k_per_row(scores, k)
                previous_rows = np.take_along_axis(
                    top_rows[chunk], columns.clip(max=k - 1), axis=1
                )
                top_rows[chunk] = np.where(
                    columns < k, previous_rows, cell_rows[(columns - k).clip(0)]
                )
        is_hit = top_scores > -np.inf
        offsets = np.append(0, is_hit.sum(axis=1).cumsum()).astype(np.int32)
        hits = questions.select(["query_id", *on])
        for name, values in (
            (key, corpus[key].take(top_rows[is_hit])),
            ("score", top_scores[is_hit] + 0.0),
        ):
            hits = hits.append_column(name, pa.ListArray.from_arrays(offsets, values))
        yield hits

    return search


def _double_schema(*names: str) -> StructType:
    return StructType.fromDDL(", ".join(f"{name} double" for name in names))


def _validate_k(k: int) -> None:
    if k < 1:
        raise ValueError("A search needs at least one hit per question.")


def score_ordering(*tie_breakers: str) -> list[Column | str]:
    """Return the sort order for hits: rounded ``score`` descending, then ``tie_breakers``."""
    return [F.rint(F.col("score") * 10.0**SCORE_DECIMALS).desc(), *tie_breakers]


def find_nearest(
    questions: DataFrame,
    corpus: DataFrame,
    corpus_key: Sequence[str],
    *,
    k: int = DEFAULT_TOP_K,
    on: Sequence[str] = (),
    cosine: bool = True,
    question_key: str = "query_id",
    block_rows: int = BLOCK_ROWS,
    many: bool = False,
) -> DataFrame:
    """Find each query's exact ``k`` nearest neighbours by cosine similarity or inner product.

    Returns ``question_key``, the corpus columns except the vector, ``score`` and ``hit_rank``.
    Ties go to the smallest ``corpus_key``, which must be unique within its group.
    ``block_rows`` and ``many`` are passed to :func:`~forumscope.operators.pairing.match_groups`.
    """
    _validate_k(k)
    schema = StructType(
        [
            questions.schema[question_key],
            *corpus.drop(VECTOR_COLUMN).schema,
            *_double_schema("score"),
        ]
    )
    candidates = match_groups(
        JoinSide(questions.select(question_key, *on, VECTOR_COLUMN), [question_key]),
        JoinSide(corpus, corpus_key),
        on,
        partial(_TopKKernel, key=question_key, k=k, cosine=cosine),
        schema,
        block_rows=block_rows,
        many=many,
    )
    return top_k_per_key(
        candidates, [question_key], score_ordering(*corpus_key), k, "hit_rank"
    )


def find_nearest_by_both_scores(
    questions: DataFrame,
    corpus: DataFrame,
    corpus_key: str,
    *,
    k: int,
    on: Sequence[str],
) -> DataFrame:
    """Like :func:`find_nearest`, but rank by cosine (``is_cosine``) and by inner product in one scan."""

    def make_kernel(query_batch: pa.RecordBatch):
        kernels = [
            _TopKKernel(query_batch, "query_id", k, cosine) for cosine in (True, False)
        ]

        def search(corpus_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for kernel in kernels:
                for hits in kernel(corpus_batch):
                    yield hits.append_column(
                        "is_cosine", pa.repeat(kernel.cosine, len(hits))
                    )

        return search

    _validate_k(k)
    score_schema = StructType.fromDDL("score double, is_cosine boolean")
    fields = [
        questions.schema["query_id"],
        *corpus.drop(VECTOR_COLUMN).schema,
        *score_schema,
    ]
    query_side = JoinSide(
        questions.select("query_id", *on, VECTOR_COLUMN), ["query_id"]
    )
    candidates = match_groups(
        query_side, JoinSide(corpus, [corpus_key]), on, make_kernel, StructType(fields)
    )
    return top_k_per_key(
        candidates, ["query_id", "is_cosine"], score_ordering(corpus_key), k, "hit_rank"
    )


def find_nearest_in_cells(
    questions: DataFrame,
    corpus: DataFrame,
    corpus_key: str,
    *,
    k: int,
    on: Sequence[str],
    block_rows: int = BLOCK_ROWS,
    many: bool = False,
) -> DataFrame:
    """Like :func:`find_nearest`, but only search rows whose ``cell`` is in the query's ``cells``.

    Returns ``query_id``, the ``on`` columns, ``corpus_key``, ``score`` and ``hit_rank``. With
    ``many`` queries, a task rarely sees the same one twice, so it has no hits to prune before the
    shuffle. In that case, hits are shuffled as arrays, which are more compact than rows.
    """
    hit_fields = [corpus.schema[corpus_key], *_double_schema("score")]
    array_fields = (
        StructField(field.name, ArrayType(field.dataType)) for field in hit_fields
    )
    schema = StructType([*questions.select("query_id", *on).schema, *array_fields])
    sides = JoinSide(questions, ["query_id"]), JoinSide(corpus, [corpus_key])
    make_kernel = partial(_make_cell_top_k_kernel, key=corpus_key, k=k, on=on)
    hits = match_groups(
        *sides, on, make_kernel, schema, block_rows=block_rows, many=many
    )
    hits = hits.repartition("query_id") if many else hits
    candidates = hits.select(
        "query_id", *on, F.inline(F.arrays_zip(corpus_key, "score"))
    )
    return top_k_per_key(
        candidates, ["query_id"], score_ordering(corpus_key), k, "hit_rank"
    )


def score_all_pairs(
    questions: DataFrame,
    corpus: DataFrame,
    corpus_key: str,
    *,
    on: Sequence[str] = (),
    question_key: str = "query_id",
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute ``dot``, ``query_norm``, ``vector_norm`` and ``cosine`` for every query-vector pair.

    Returns one row per pair. For only the top matches, use :func:`find_nearest`.
    """

    def make_kernel(query_batch: pa.RecordBatch):
        queries = to_matrix(query_batch[VECTOR_COLUMN])
        query_norms = np.linalg.norm(queries, axis=1)

        def score_batch(corpus_batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            vectors = to_matrix(corpus_batch[VECTOR_COLUMN])
            vector_norms = np.linalg.norm(vectors, axis=1)
            chunk_size = max(1, _SCORES_PER_BLOCK // len(vectors))
            for start in range(0, len(queries), chunk_size):
                dot_products = (queries[start : start + chunk_size] @ vectors.T).ravel()
                i, j = np.divmod(
                    np.arange(len(dot_products)) + start * len(vectors), len(vectors)
                )
                norm_products = query_norms[i] * vector_norms[j]
                yield _build_pair_batch(
                    query_batch.select([question_key]).take(i),
                    corpus_batch.select([corpus_key]).take(j),
                    dot=dot_products,
                    query_norm=query_norms[i],
                    vector_norm=vector_norms[j],
                    cosine=dot_products / np.where(norm_products > 0, norm_products, 1),
                )

        return score_batch

    score_schema = _double_schema("dot", "query_norm", "vector_norm", "cosine")
    return match_groups(
        JoinSide(questions.select(question_key, *on, VECTOR_COLUMN), [question_key]),
        JoinSide(corpus.select(corpus_key, *on, VECTOR_COLUMN), [corpus_key]),
        on,
        make_kernel,
        StructType(
            [questions.schema[question_key], corpus.schema[corpus_key], *score_schema]
        ),
        block_rows=block_rows,
    )
